WITH cells AS (
    SELECT unnest(['stock', 'lead_time_days', 'unit_cost']) AS name,
        unnest([stock, lead_time_days, if(is_outlier, NULL, unit_cost)]) AS amount
    FROM fenced_listings
    UNION ALL
    SELECT 'shipping_cost', shipping_cost FROM validated_sales WHERE NOT (is_future OR bad_quantity)
    UNION ALL
    SELECT unnest(['product_rating', 'age', 'nps']), unnest([product_rating, age, nps])
    FROM first_responses
)
SELECT column_name, count(amount) AS basis_count, median(amount::DOUBLE) AS fill_value,
    count(name) - count(amount) AS filled_count
FROM (SELECT unnest([
    'stock', 'lead_time_days', 'unit_cost', 'shipping_cost', 'product_rating', 'age', 'nps'
]) AS column_name)
LEFT JOIN cells ON name = column_name
GROUP BY column_name
