SELECT (row_number() OVER (ORDER BY sum(f.margin), sku_id))::INTEGER AS sort_order, sku_id,
    sum(f.margin)::DOUBLE AS margin, sum(revenue)::DOUBLE AS revenue, sum(quantity)::BIGINT AS units
FROM sale_facts f
WHERE channel = 'Online' AND sku_id IS NOT NULL
GROUP BY sku_id
HAVING sum(f.margin) < 0
QUALIFY sort_order <= 10
