SELECT sale_date, channel, count(*) AS sale_count, count(*) FILTER (is_ghost) AS ghost_sales,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue,
    coalesce(sum(revenue) FILTER (is_ghost), 0)::DOUBLE AS ghost_revenue
FROM (SELECT DISTINCT sale_seq, sale_date, channel, is_ghost, revenue FROM sale_facts)
GROUP BY sale_date, channel
