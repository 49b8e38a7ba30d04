SELECT DISTINCT warehouse, sale_date, count(*) OVER four_weeks AS sale_count,
    100 * avg((delivery_gap_days > 0)::INTEGER) OVER four_weeks AS late_pct,
    avg(nps) OVER four_weeks AS nps, avg(ticket_active::INTEGER) OVER four_weeks AS ticket_rate
FROM sale_facts
WHERE warehouse IS NOT NULL AND sale_date IS NOT NULL
WINDOW four_weeks AS (PARTITION BY warehouse ORDER BY sale_date RANGE INTERVAL 27 DAYS PRECEDING)
