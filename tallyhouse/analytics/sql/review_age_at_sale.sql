WITH aged AS (
    SELECT nps, ticket_active, sale_date - (
        SELECT max(l.last_review)
        FROM standard_listings l
        WHERE l.sku_id = s.sku_id AND l.last_review <= s.sale_date
    ) AS age
    FROM sale_facts s
    WHERE NOT is_ghost AND sku_id IS NOT NULL AND sale_date IS NOT NULL
)
SELECT
    CASE WHEN age IS NULL THEN 'none' WHEN age < 30 THEN '0-29' WHEN age < 90 THEN '30-89'
        WHEN age < 180 THEN '90-179' WHEN age < 365 THEN '180-364' ELSE '365+' END AS age_band,
    count(*) AS sale_count, avg(age) AS mean_age_days, avg(nps) AS nps,
    avg(ticket_active::INTEGER) AS ticket_rate
FROM aged
GROUP BY age_band
