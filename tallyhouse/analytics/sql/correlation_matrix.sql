WITH names AS (
    SELECT unnest([
        'quantity', 'unit_price', 'shipping_cost', 'delivery_days', 'stock', 'unit_cost',
        'reorder_point', 'lead_time_days', 'nps', 'product_rating', 'logistics_rating',
        'ticket_share', 'revenue', 'margin', 'margin_pct', 'delivery_gap_days'
    ]) AS name, unnest(range(1, 17)) AS place
), numbers AS (
    SELECT [
        quantity, unit_price::DOUBLE, shipping_cost, delivery_days, stock, unit_cost,
        reorder_point, lead_time_days, nps, product_rating, logistics_rating,
        ticket_share, revenue, margin, margin_pct, delivery_gap_days
    ] AS cells
    FROM sale_facts
), paired AS (
    SELECT a.name AS col_x, b.name AS col_y, cells[a.place] AS x, cells[b.place] AS y
    FROM (SELECT cells FROM numbers UNION ALL SELECT NULL), names a, names b
)
SELECT col_x, col_y, count(x + y) AS pairs,
    CASE WHEN min(x + 0 * y) < max(x + 0 * y) AND min(y + 0 * x) < max(y + 0 * x)
        THEN corr(x, y) END AS pearson
FROM paired
GROUP BY col_x, col_y
