-- Rows of the master and of its next export, typed and labelled but not repaired.
SELECT i.origin, i.ingest_seq, i.sku_id,
    CASE lower(c.stripped)
        WHEN 'smart-phone' THEN 'Smartphones'
        WHEN 'smartphone' THEN 'Smartphones'
        WHEN 'laptop' THEN 'Laptops'
        WHEN 'monitor' THEN 'Monitores'
        WHEN 'tablet' THEN 'Tablets'
        WHEN '???' THEN 'Sin categoría'
        ELSE coalesce(c.title, 'Nan')
    END AS category,
    s.number AS stock,
    u.number AS unit_cost,
    r.whole AS reorder_point,
    CASE WHEN l.stripped = 'inmediato' THEN 0
        WHEN contains(l.stripped, '-') THEN (a.number + b.number) * 0.5
        ELSE l.number
    END::DECIMAL(28, 9) AS lead_time_days,
    upper(w.stripped) AS warehouse,
    d.month_first AS last_review
FROM inventory_cells i
LEFT JOIN cell_readings c ON c.cell = i.category
LEFT JOIN cell_readings s ON s.cell = i.stock
LEFT JOIN cell_readings u ON u.cell = i.unit_cost
LEFT JOIN cell_readings r ON r.cell = i.reorder_point
LEFT JOIN cell_readings w ON w.cell = i.warehouse
LEFT JOIN cell_readings d ON d.cell = i.last_review
LEFT JOIN lead_time_phrases p ON p.cell = i.lead_time_days
LEFT JOIN cell_readings l ON l.cell = p.phrase
LEFT JOIN cell_readings a ON a.cell = p.range_start
LEFT JOIN cell_readings b ON b.cell = p.range_end
