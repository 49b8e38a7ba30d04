SELECT ingest_seq, sale_date, quantity,
    if(is_future OR bad_quantity, 'excluded', 'kept') AS disposition
FROM validated_sales
