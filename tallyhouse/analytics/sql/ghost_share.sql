SELECT ghost_sales AS sale_count, ghost_revenue AS revenue,
    100 * ghost_revenue / nullif(total_revenue, 0) AS share_pct
FROM executive_kpis
