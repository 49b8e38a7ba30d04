SELECT column_name, ingest_seq,
    CASE WHEN raw_text IS NULL THEN 'missing'
        WHEN r.amount IS NULL THEN 'unreadable'
        WHEN o.side IS NOT NULL THEN 'outlier'
        WHEN column_name = 'product_rating' AND r.amount NOT BETWEEN 1 AND 5 THEN 'out_of_range'
        WHEN column_name = 'age' AND r.amount NOT BETWEEN 18 AND 100 THEN 'out_of_range'
        WHEN column_name = 'stock' AND r.amount < 0 THEN 'clamped'
        WHEN column_name = 'nps' AND abs(r.amount) > 100 THEN 'clamped'
    END AS reason,
    raw_text, clean_value
FROM clean_numbers
JOIN raw_numbers r USING (column_name, ingest_seq)
LEFT JOIN iqr_outliers o USING (column_name, ingest_seq)
WHERE reason IS NOT NULL
