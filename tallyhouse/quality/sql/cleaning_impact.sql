SELECT
    CASE WHEN is_ghost THEN 'ghost' WHEN l.unit_cost IS NULL THEN 'filled'
        WHEN l.is_outlier THEN 'replaced' ELSE 'recorded' END AS cost_basis,
    v.shipping_cost IS NULL AS shipping_filled, count(*) AS sale_count,
    count(*) FILTER (f.margin < 0) AS loss_count, coalesce(sum(f.revenue), 0)::DOUBLE AS revenue,
    coalesce(sum(f.margin), 0)::DOUBLE AS margin,
    coalesce(sum(f.revenue - f.quantity * l.unit_cost - v.shipping_cost), 0)::DOUBLE AS raw_margin
FROM sale_facts f
JOIN validated_sales v ON v.ingest_seq = f.sale_seq
LEFT JOIN fenced_listings l ON l.ingest_seq = f.inventory_seq
GROUP BY cost_basis, shipping_filled
