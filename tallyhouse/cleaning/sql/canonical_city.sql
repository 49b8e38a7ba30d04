SELECT 'city' AS column_name, ingest_seq, city AS raw_text, city_label AS clean_value
FROM validated_sales
