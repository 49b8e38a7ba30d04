SELECT grouping(sale_month) = 1 AS all_months, grouping(category) = 1 AS all_categories,
    grouping(warehouse) = 1 AS all_warehouses, sale_month, category, warehouse,
    count(*) AS sale_count, count(*) FILTER (is_ghost) AS ghost_sales,
    count(*) FILTER (ticket_active) AS active_tickets, coalesce(sum(revenue), 0)::DOUBLE AS revenue,
    coalesce(sum(margin), 0)::DOUBLE AS margin, count(nps) AS nps_count, avg(nps) AS mean_nps
FROM sale_facts
GROUP BY CUBE (sale_month, category, warehouse)
HAVING count(*) > 0
