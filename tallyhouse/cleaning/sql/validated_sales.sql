-- All sales typed, with their standard labels alongside and the rules they break.
SELECT t.ingest_seq, t.transaction_id, t.sku_id, d.day_first AS sale_date, q.whole AS quantity,
    p.number AS unit_price, s.number AS shipping_cost, y.whole AS delivery_days,
    t.shipping_status, t.city, t.channel,
    coalesce(u.title, 'Desconocido') AS status_label,
    CASE lower(c.stripped) WHEN 'bog' THEN 'Bogotá' WHEN 'med' THEN 'Medellín'
        ELSE coalesce(c.title, 'Nan') END AS city_label,
    coalesce(d.day_first > DATE '2026-03-01', false) AS is_future,
    coalesce(q.whole <= 0, false) AS bad_quantity
FROM sales_cells t
LEFT JOIN cell_readings d ON d.cell = t.sale_date
LEFT JOIN cell_readings q ON q.cell = t.quantity
LEFT JOIN cell_readings p ON p.cell = t.unit_price
LEFT JOIN cell_readings s ON s.cell = t.shipping_cost
LEFT JOIN cell_readings y ON y.cell = t.delivery_days
LEFT JOIN cell_readings u ON u.cell = t.shipping_status
LEFT JOIN cell_readings c ON c.cell = t.city
