SELECT column_name, ingest_seq, raw_text,
    CASE WHEN column_name = 'stock' AND amount < 0 THEN 0
        WHEN column_name = 'nps' AND abs(amount) > 100 THEN 100 * sign(amount)
        ELSE amount END::DOUBLE AS clean_value
FROM raw_numbers
WHERE column_name IN ('stock', 'nps')
