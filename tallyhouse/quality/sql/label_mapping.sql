SELECT column_name, raw_value, clean_value, count(*) AS row_count
FROM (
    SELECT unnest(['category', 'warehouse']) AS column_name,
        unnest([c.category, c.warehouse]) AS raw_value,
        unnest([l.category, l.warehouse]) AS clean_value
    FROM inventory_cells c
    JOIN standard_listings l USING (origin, ingest_seq)
    WHERE origin = 'master'
    UNION ALL
    SELECT unnest(['city', 'shipping_status']), unnest([city, shipping_status]),
        unnest([city_label, status_label])
    FROM validated_sales
    UNION ALL SELECT 'ticket_text', ticket_text, has_ticket::VARCHAR FROM typed_responses
)
GROUP BY ALL
