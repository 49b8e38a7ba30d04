SELECT channel, coalesce(sum(revenue), 0)::DOUBLE AS revenue,
    coalesce(sum(margin), 0)::DOUBLE AS margin
FROM sale_facts
WHERE channel IS NOT NULL
GROUP BY channel
