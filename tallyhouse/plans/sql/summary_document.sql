SELECT 'kpi' AS section,
    unnest(['ingreso_total', 'margen_total', 'margen_pct', 'ventas_fantasma', 'ingreso_fantasma',
        'nps_promedio', 'tickets_pct']) AS entry,
    unnest([total_revenue, total_margin, margin_pct, ghost_sales, ghost_revenue, mean_nps,
        ticket_pct]) AS amount
FROM executive_kpis
UNION ALL SELECT 'top_margenes_negativos', sku_id, margin FROM lowest_margin_skus
UNION ALL SELECT 'ciudades_nps', city, nps FROM city_nps
UNION ALL SELECT 'bodegas_tickets', warehouse, ticket_pct FROM warehouse_ticket_pct
