-- All SKUs sold, from the lowest margin up.
SELECT (row_number() OVER (ORDER BY t.margin, sku_id))::INTEGER AS sort_order, sku_id,
    margin::DOUBLE AS margin, revenue::DOUBLE AS revenue, units
FROM sku_totals t
