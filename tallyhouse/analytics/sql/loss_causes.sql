SELECT category, channel,
    CASE WHEN unit_price <= 0 THEN 'no_price' WHEN unit_price < unit_cost THEN 'below_cost'
        ELSE 'shipping' END AS cause,
    count(*) AS sale_count, sum(margin)::DOUBLE AS loss, sum(shipping_cost)::DOUBLE AS shipping_cost
FROM sale_facts
WHERE margin < 0
GROUP BY category, channel, cause
