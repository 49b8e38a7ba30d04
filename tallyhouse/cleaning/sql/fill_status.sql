SELECT 'shipping_status' AS column_name, ingest_seq, shipping_status AS raw_text,
    status_label AS clean_value
FROM validated_sales
