SELECT sku_id, sum(quantity)::BIGINT AS units, sum(f.margin)::DOUBLE AS margin,
    sum(revenue)::DOUBLE / units AS mean_price,
    sum(revenue - f.margin)::DOUBLE / units AS floor_price,
    100 * (floor_price - mean_price) / nullif(mean_price, 0) AS raise_pct
FROM sale_facts f
WHERE channel = 'Online' AND sku_id IS NOT NULL AND f.margin IS NOT NULL
GROUP BY sku_id
HAVING sum(f.margin) < 0
