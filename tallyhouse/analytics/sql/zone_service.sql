SELECT city, warehouse, city || ' / ' || warehouse AS zone, avg(delivery_days) AS delivery_days,
    avg(nps) AS nps, avg(ticket_active::INTEGER) AS ticket_rate,
    count(transaction_id) AS order_count
FROM sale_facts
WHERE warehouse IS NOT NULL
GROUP BY city, warehouse
