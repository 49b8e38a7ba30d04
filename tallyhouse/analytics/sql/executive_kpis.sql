SELECT coalesce(sum(revenue), 0)::DOUBLE AS total_revenue,
    coalesce(sum(margin), 0)::DOUBLE AS total_margin,
    100 * total_margin / nullif(total_revenue, 0) AS margin_pct,
    count(*) FILTER (is_ghost) AS ghost_sales,
    coalesce(sum(revenue) FILTER (is_ghost), 0)::DOUBLE AS ghost_revenue,
    avg(nps) AS mean_nps,
    100 * avg(ticket_active::INTEGER) AS ticket_pct
FROM sale_facts
