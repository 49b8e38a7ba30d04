SELECT column_name, ingest_seq, raw_text, amount::DOUBLE AS clean_value
FROM raw_numbers
WHERE column_name IN ('stock', 'unit_cost', 'product_rating', 'age', 'nps')
