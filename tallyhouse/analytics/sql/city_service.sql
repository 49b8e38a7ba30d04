SELECT city, avg(delivery_days) AS delivery_days, avg(nps) AS nps FROM sale_facts GROUP BY city
