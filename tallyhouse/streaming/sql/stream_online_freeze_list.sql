SELECT sku_id, count(*) AS sale_count, sum(quantity)::BIGINT AS units,
    sum(revenue)::DOUBLE AS revenue, sum(f.margin)::DOUBLE AS margin, max(sale_date) AS last_sale
FROM sale_facts f
WHERE channel = 'Online' AND sku_id IS NOT NULL
GROUP BY sku_id
HAVING sum(f.margin) < 0
