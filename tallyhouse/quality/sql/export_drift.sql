WITH next_sales AS (
    WITH raw_transactions AS (SELECT * FROM transaction_updates)
    SELECT * FROM (
        {validated_sales}
    )
), both_sides AS (
    SELECT origin = 'update' AS is_new,
        unnest(['stock', 'unit_cost', 'reorder_point', 'lead_time_days', 'category', 'warehouse'])
            AS name,
        unnest([l.stock, l.unit_cost, l.reorder_point, l.lead_time_days]) AS number,
        unnest([NULL, NULL, NULL, NULL, if(c.category IS NULL, NULL, l.category), l.warehouse])
            AS label
    FROM inventory_cells c
    JOIN standard_listings l USING (origin, ingest_seq)
    UNION ALL
    SELECT is_new,
        unnest(['quantity', 'unit_price', 'shipping_cost', 'delivery_days', 'shipping_status',
            'city', 'channel']),
        unnest([quantity, unit_price, shipping_cost, delivery_days]),
        unnest([NULL, NULL, NULL, NULL, if(shipping_status IS NULL, NULL, status_label),
            if(city IS NULL, NULL, city_label), channel])
    FROM (SELECT false AS is_new, * FROM validated_sales UNION ALL SELECT true, * FROM next_sales)
), counted AS (
    SELECT name, number, label, count(*) FILTER (NOT is_new) AS s, count(*) FILTER (is_new) AS n
    FROM both_sides
    WHERE number IS NOT NULL OR label IS NOT NULL
    GROUP BY ALL
), compared AS (
    SELECT *, nullif(sum(s) OVER whole, 0) AS all_s, nullif(sum(n) OVER whole, 0) AS all_n,
        sum(s) OVER so_far AS s_so_far, sum(n) OVER so_far AS n_so_far
    FROM counted
    WINDOW whole AS (PARTITION BY name), so_far AS (PARTITION BY name ORDER BY number)
)
SELECT column_name, coalesce(sum(s), 0)::BIGINT AS stored_values,
    coalesce(sum(n), 0)::BIGINT AS new_values,
    if(count(label) > 0, sum(abs(s / all_s - n / all_n)) / 2,
        max(abs(s_so_far / all_s - n_so_far / all_n))) AS distance,
    coalesce(sum(n) FILTER (s = 0 AND (label IS NOT NULL OR s_so_far IN (0, all_s))), 0)::BIGINT
        AS unseen_values
FROM (SELECT unnest([
    'stock', 'unit_cost', 'reorder_point', 'lead_time_days', 'category', 'warehouse', 'quantity',
    'unit_price', 'shipping_cost', 'delivery_days', 'shipping_status', 'city', 'channel'
]) AS column_name)
LEFT JOIN compared ON name = column_name
GROUP BY column_name
