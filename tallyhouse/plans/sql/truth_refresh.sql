WITH merged_master AS (
    SELECT * FROM raw_inventory
    WHERE ingest_seq IN (SELECT ingest_seq FROM inventory_upsert WHERE origin = 'master')
    UNION ALL
    SELECT * FROM inventory_updates
    WHERE ingest_seq IN (SELECT ingest_seq FROM inventory_upsert WHERE origin = 'update')
), merged_sales AS (
    SELECT * EXCLUDE (outcome) FROM transactions_upsert
), new_facts AS (
    WITH raw_inventory AS (SELECT * FROM merged_master),
        raw_transactions AS (SELECT * FROM merged_sales)
    SELECT * FROM (
        {sale_facts}
    )
)
SELECT coalesce(sale_month, 'undated') AS sale_month,
    count(*) FILTER (NOT is_new) AS old_rows, count(*) FILTER (is_new) AS new_rows,
    count(*) FILTER (is_ghost AND NOT is_new) AS old_ghosts,
    count(*) FILTER (is_ghost AND is_new) AS new_ghosts,
    coalesce(sum(revenue) FILTER (NOT is_new), 0)::DOUBLE AS old_revenue,
    coalesce(sum(revenue) FILTER (is_new), 0)::DOUBLE AS new_revenue,
    coalesce(sum(margin) FILTER (NOT is_new), 0)::DOUBLE AS old_margin,
    coalesce(sum(margin) FILTER (is_new), 0)::DOUBLE AS new_margin
FROM (SELECT false AS is_new, * FROM sale_facts UNION ALL SELECT true, * FROM new_facts)
GROUP BY ALL
