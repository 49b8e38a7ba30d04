SELECT 'category' AS column_name, ingest_seq, c.category AS raw_text, l.category AS clean_value
FROM inventory_cells c
JOIN standard_listings l USING (origin, ingest_seq)
WHERE origin = 'master'
