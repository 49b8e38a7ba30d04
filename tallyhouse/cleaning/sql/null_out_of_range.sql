SELECT column_name, ingest_seq, raw_text,
    CASE WHEN if(column_name = 'age', amount BETWEEN 18 AND 100, amount BETWEEN 1 AND 5)
        THEN amount::DOUBLE END AS clean_value
FROM raw_numbers
WHERE column_name IN ('product_rating', 'age')
