SELECT city, warehouse, count(*) AS measured,
    count(*) FILTER (delivery_gap_days > 0) AS late_count, 100 * late_count / measured AS late_pct,
    avg(delivery_gap_days) AS mean_gap, quantile_cont(delivery_gap_days::DOUBLE, 0.5) AS median_gap,
    quantile_cont(delivery_gap_days::DOUBLE, 0.9) AS p90_gap
FROM sale_facts
WHERE warehouse IS NOT NULL AND delivery_gap_days IS NOT NULL
GROUP BY city, warehouse
