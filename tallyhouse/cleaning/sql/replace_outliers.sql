SELECT column_name, ingest_seq, raw_text, clean_value
FROM clean_numbers
JOIN raw_numbers USING (column_name, ingest_seq)
WHERE column_name = 'unit_cost'
