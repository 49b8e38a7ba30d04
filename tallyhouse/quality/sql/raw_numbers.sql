-- Every raw cell of a number column, as written and as read.
WITH cells AS (
    SELECT ingest_seq, unnest(['stock', 'unit_cost', 'reorder_point']) AS column_name,
        unnest([stock, unit_cost, reorder_point]) AS raw_text
    FROM inventory_cells WHERE origin = 'master'
    UNION ALL
    SELECT ingest_seq, unnest(['quantity', 'unit_price', 'shipping_cost', 'delivery_days']),
        unnest([quantity, unit_price, shipping_cost, delivery_days])
    FROM sales_cells
    UNION ALL
    SELECT ingest_seq, unnest(['product_rating', 'logistics_rating', 'age', 'nps']),
        unnest([product_rating, logistics_rating, age, nps])
    FROM feedback_cells
)
SELECT column_name, ingest_seq, raw_text,
    if(column_name IN ('reorder_point', 'quantity', 'delivery_days', 'logistics_rating'),
        r.whole, r.number) AS amount
FROM cells
LEFT JOIN cell_readings r ON r.cell = raw_text
UNION ALL
SELECT 'lead_time_days', ingest_seq, c.lead_time_days, l.lead_time_days
FROM inventory_cells c
JOIN standard_listings l USING (origin, ingest_seq)
WHERE origin = 'master'
