-- The clean sales, in decimals.
SELECT ingest_seq, transaction_id, sku_id, sale_date, quantity, unit_price,
    coalesce(shipping_cost, (median(shipping_cost::DOUBLE) OVER ())::DECIMAL(28, 9))
        AS shipping_cost,
    delivery_days, status_label AS shipping_status, city_label AS city, channel
FROM validated_sales
WHERE NOT is_future AND NOT bad_quantity
