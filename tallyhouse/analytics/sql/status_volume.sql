SELECT shipping_status, count(transaction_id) AS sale_count, avg(delivery_days) AS delivery_days
FROM sale_facts
GROUP BY shipping_status
