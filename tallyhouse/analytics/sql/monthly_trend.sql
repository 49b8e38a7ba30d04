SELECT sale_month, coalesce(sum(revenue), 0)::DOUBLE AS revenue,
    coalesce(sum(margin), 0)::DOUBLE AS margin
FROM sale_facts
WHERE sale_month IS NOT NULL
GROUP BY sale_month
