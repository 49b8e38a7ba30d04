-- The clean product master, in decimals.
WITH filled AS (
    SELECT ingest_seq, sku_id, category,
        coalesce(stock, (median(stock::DOUBLE) OVER ())::DECIMAL(28, 9)) AS stock,
        coalesce(
            CASE WHEN NOT is_outlier THEN unit_cost END,
            (median(unit_cost::DOUBLE) FILTER (WHERE NOT is_outlier) OVER ())::DECIMAL(28, 9)
        ) AS unit_cost,
        reorder_point,
        coalesce(lead_time_days, (median(lead_time_days::DOUBLE) OVER ())::DECIMAL(28, 9))
            AS lead_time_days,
        warehouse, last_review
    FROM fenced_listings
)
SELECT * REPLACE (CASE WHEN stock < 0 THEN 0 ELSE stock END AS stock) FROM filled
