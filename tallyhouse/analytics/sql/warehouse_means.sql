-- The means that the warehouse reports choose from.
SELECT warehouse, avg(delivery_days) AS delivery_days, avg(stock) AS stock, avg(nps) AS nps,
    avg(ticket_active::INTEGER) AS ticket_rate, avg(review_age_days) AS review_age_days
FROM sale_facts
WHERE warehouse IS NOT NULL
GROUP BY warehouse
