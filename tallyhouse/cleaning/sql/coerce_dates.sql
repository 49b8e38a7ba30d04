SELECT 'sale_date' AS column_name, ingest_seq, sale_date AS raw_text, day_first AS clean_value
FROM sales_cells
LEFT JOIN cell_readings ON cell = sale_date
UNION ALL
SELECT 'last_review', ingest_seq, last_review, month_first
FROM inventory_cells
LEFT JOIN cell_readings ON cell = last_review
WHERE origin = 'master'
