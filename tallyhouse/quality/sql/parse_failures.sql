WITH texts AS (
    SELECT column_name, raw_text, is_read, count(*) AS cells
    FROM (
        SELECT column_name, raw_text, amount IS NOT NULL AS is_read FROM raw_numbers
        UNION ALL SELECT column_name, raw_text, clean_value IS NOT NULL FROM coerce_dates
    )
    GROUP BY ALL
)
SELECT column_name, coalesce(sum(cells) FILTER (raw_text IS NULL), 0)::BIGINT AS missing_cells,
    coalesce(sum(cells) FILTER (is_read), 0)::BIGINT AS readable_cells,
    coalesce(sum(cells), 0)::BIGINT - missing_cells - readable_cells AS unreadable_cells,
    first(raw_text ORDER BY cells DESC, raw_text) FILTER (NOT is_read AND raw_text IS NOT NULL)
        AS top_unreadable
FROM (SELECT unnest([
    'stock', 'unit_cost', 'reorder_point', 'lead_time_days', 'last_review', 'sale_date', 'quantity',
    'unit_price', 'shipping_cost', 'delivery_days', 'product_rating', 'logistics_rating', 'age',
    'nps'
]) AS column_name)
LEFT JOIN texts USING (column_name)
GROUP BY column_name
