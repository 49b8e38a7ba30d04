-- The figures that the category reports choose from.
SELECT category, avg(stock) AS stock, avg(nps) AS nps, avg(product_rating) AS product_rating,
    avg(logistics_rating) AS logistics_rating, avg(ticket_active::INTEGER) AS ticket_rate,
    coalesce(sum(margin), 0)::DOUBLE AS margin
FROM sale_facts
WHERE category IS NOT NULL
GROUP BY category
