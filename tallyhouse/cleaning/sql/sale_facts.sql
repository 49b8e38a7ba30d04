-- The truth table with money in decimals, plus month, ticket flag and age of the stock count.
SELECT s.ingest_seq AS sale_seq, i.ingest_seq AS inventory_seq,
    s.* EXCLUDE (ingest_seq), i.* EXCLUDE (ingest_seq, sku_id),
    CASE WHEN i.ingest_seq IS NULL THEN 'left_only' ELSE 'both' END AS catalog_match,
    f.nps::DECIMAL(28, 12) AS nps, f.product_rating, f.logistics_rating, f.ticket_share,
    i.ingest_seq IS NULL AS is_ghost,
    s.quantity * s.unit_price AS revenue,
    revenue - s.quantity * i.unit_cost - s.shipping_cost AS margin,
    100 * margin::DOUBLE / nullif(revenue, 0) AS margin_pct,
    s.delivery_days - i.lead_time_days AS delivery_gap_days,
    strftime(s.sale_date, '%Y-%m') AS sale_month,
    coalesce(f.ticket_share > 0.5, false) AS ticket_active,
    (DATE '2026-03-01' - i.last_review)::INTEGER AS review_age_days
FROM kept_sales s
LEFT JOIN repaired_listings i ON s.sku_id IS NOT DISTINCT FROM i.sku_id
LEFT JOIN feedback_per_sale f ON s.transaction_id = f.transaction_id
