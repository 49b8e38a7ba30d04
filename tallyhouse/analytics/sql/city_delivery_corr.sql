WITH correlated AS (
    SELECT city, count(*) AS pairs,
        CASE WHEN min(delivery_days) < max(delivery_days) AND min(nps) < max(nps)
            THEN corr(delivery_days, nps) END AS pearson
    FROM sale_facts
    WHERE delivery_days IS NOT NULL AND nps IS NOT NULL
    GROUP BY city
)
SELECT (row_number() OVER (ORDER BY round(abs(pearson), 9) DESC NULLS LAST, city))::INTEGER
    AS sort_order, city, delivery_days, nps, coalesce(pairs, 0) AS pairs, pearson
FROM city_service
LEFT JOIN correlated USING (city)
