WITH repeated AS (
    SELECT sku_id, count(*) AS listings, count(DISTINCT warehouse) AS warehouse_count,
        min(unit_cost) AS min_cost, max(unit_cost) AS max_cost
    FROM clean_inventory
    GROUP BY sku_id
    HAVING count(*) > 1
)
SELECT r.sku_id, listings, warehouse_count, min_cost, max_cost, count(s.ingest_seq) AS kept_sales,
    coalesce(sum((listings - 1) * s.quantity * s.unit_price), 0)::DOUBLE AS overstated_revenue
FROM repeated r
LEFT JOIN kept_sales s ON s.sku_id IS NOT DISTINCT FROM r.sku_id
GROUP BY ALL
