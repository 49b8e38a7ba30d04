SELECT sku_id, count(*) AS sale_count, coalesce(sum(quantity), 0)::BIGINT AS units,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue, min(sale_date) AS first_sale,
    max(sale_date) AS last_sale, count(DISTINCT channel) AS channel_count,
    coalesce(sku_id IN (SELECT sku_id FROM inventory_cells WHERE origin = 'update'), false)
        AS listed_later
FROM sale_facts
WHERE is_ghost
GROUP BY sku_id
