-- Stock is shown before negative values are raised to zero.
SELECT column_name, ingest_seq, raw_text,
    if(column_name = 'stock', coalesce(amount::DOUBLE, fill_value), clean_value) AS clean_value
FROM clean_numbers
JOIN raw_numbers USING (column_name, ingest_seq)
JOIN imputation_values USING (column_name)
WHERE column_name <> 'unit_cost'
