WITH flagged AS (
    SELECT date_trunc('month', v.sale_date)::DATE AS month, v.channel, is_future, bad_quantity,
        v.transaction_id IS NOT NULL
            AND ingest_seq > min(ingest_seq) OVER (PARTITION BY v.transaction_id) AS is_repeat,
        10 - list_count([c.transaction_id, c.sku_id, c.sale_date, c.quantity, c.unit_price,
            c.shipping_cost, c.delivery_days, c.shipping_status, c.city, c.channel]) AS gaps
    FROM validated_sales v
    JOIN sales_cells c USING (ingest_seq)
), months AS (
    SELECT month, channel, count(*) AS row_count, count(*) FILTER (is_future) AS future_count,
        count(*) FILTER (bad_quantity) AS bad_quantity_count,
        count(*) FILTER (is_repeat) AS repeated_count, 10 * avg(gaps) AS null_pct
    FROM flagged
    GROUP BY month, channel
)
SELECT coalesce(strftime(m.month, '%Y-%m'), 'undated') AS sale_month, m.* EXCLUDE (month),
    p.null_pct AS previous_null_pct
FROM months m
LEFT JOIN months p
    ON p.channel IS NOT DISTINCT FROM m.channel AND p.month = m.month - INTERVAL 1 MONTH
