SELECT city, strftime(sale_date, '%Y-%m') AS sale_month, count(*) AS pairs,
    count(*) FILTER (has_ticket) AS tickets, avg(r.nps) AS nps,
    coalesce(sum(r.nps) < 0, false) AS alert
FROM kept_sales
JOIN first_responses r USING (transaction_id)
WHERE sale_date IS NOT NULL
GROUP BY city, sale_month
