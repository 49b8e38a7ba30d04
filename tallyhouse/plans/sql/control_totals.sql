WITH outputs AS (
    SELECT 'clean_inventory' AS name, sku_id AS id, unit_cost AS amount FROM clean_inventory
    UNION ALL SELECT 'cost_exceptions', sku_id, unit_cost FROM cost_exceptions
    UNION ALL SELECT 'clean_transactions', transaction_id, shipping_cost FROM clean_transactions
    UNION ALL SELECT 'excluded_sales', transaction_id, shipping_cost FROM excluded_sales
    UNION ALL SELECT 'clean_feedback', feedback_id, nps FROM clean_feedback
    UNION ALL SELECT 'excluded_feedback', feedback_id, nps
    FROM typed_responses WHERE ingest_seq > kept_seq
    UNION ALL SELECT 'truth_table', transaction_id, margin FROM truth_table
)
SELECT output_name, count(name) AS row_count, count(DISTINCT id) AS distinct_ids,
    coalesce(sum(amount::DECIMAL(28, 9)), 0)::DOUBLE AS control_total
FROM (SELECT unnest([
    'clean_inventory', 'cost_exceptions', 'clean_transactions', 'excluded_sales', 'clean_feedback',
    'excluded_feedback', 'truth_table'
]) AS output_name)
LEFT JOIN outputs ON name = output_name
GROUP BY output_name
