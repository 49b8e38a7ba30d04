-- The columns of each table, raw and clean.
SELECT dataset, is_clean, unnest(names || if(is_clean, added, [])) AS column_name
FROM (VALUES
    ('Inventario', ['sku_id', 'category', 'stock', 'unit_cost', 'reorder_point', 'lead_time_days',
        'warehouse', 'last_review'], []),
    ('Transacciones', ['transaction_id', 'sku_id', 'sale_date', 'quantity', 'unit_price',
        'shipping_cost', 'delivery_days', 'shipping_status', 'city', 'channel'], []),
    ('Feedback', ['feedback_id', 'transaction_id', 'product_rating', 'logistics_rating',
        'comment_text', 'recommends', 'ticket_text', 'age', 'nps'], ['has_ticket'])
) AS tables (dataset, names, added), (VALUES (false), (true)) AS stages (is_clean)
