SELECT ingest_seq, if(is_future OR bad_quantity, 'excluded', 'kept') AS disposition,
    transaction_id, sku_id, sale_date, quantity, unit_price::DOUBLE AS unit_price,
    shipping_cost::DOUBLE AS shipping_cost, delivery_days,
    if(disposition = 'kept', status_label, shipping_status) AS shipping_status,
    if(disposition = 'kept', city_label, city) AS city, channel
FROM validated_sales
