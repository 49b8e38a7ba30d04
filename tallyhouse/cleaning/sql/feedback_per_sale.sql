SELECT transaction_id, avg(nps) AS nps, avg(product_rating) AS product_rating,
    avg(logistics_rating) AS logistics_rating, avg(has_ticket::INTEGER) AS ticket_share
FROM filled_responses
WHERE transaction_id IS NOT NULL
GROUP BY transaction_id
