SELECT column_name, count(amount) AS value_count,
    CASE WHEN value_count < 3 THEN NULL WHEN min(amount) = max(amount) THEN 0
        ELSE skewness(amount) END AS skewness,
    if(abs(skewness) >= 0.5, 'asimetrica', 'aproximadamente simetrica') AS shape,
    'Mediana' AS advice
FROM (SELECT unnest(['stock', 'unit_cost', 'shipping_cost']) AS column_name)
LEFT JOIN raw_numbers USING (column_name)
GROUP BY column_name
