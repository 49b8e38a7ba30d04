-- Exact totals per SKU.
SELECT sku_id, coalesce(sum(margin), 0) AS margin, coalesce(sum(revenue), 0) AS revenue,
    coalesce(sum(quantity), 0)::BIGINT AS units
FROM sale_facts
WHERE sku_id IS NOT NULL
GROUP BY sku_id
