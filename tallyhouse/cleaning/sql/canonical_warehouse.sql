SELECT 'warehouse' AS column_name, ingest_seq, c.warehouse AS raw_text, l.warehouse AS clean_value
FROM inventory_cells c
JOIN standard_listings l USING (origin, ingest_seq)
WHERE origin = 'master'
