SELECT 1 AS question, 'worst_sku' AS finding, sku_id AS subject, margin AS amount
FROM worst_sku_detail WHERE sort_order = 1
UNION ALL (
    SELECT 1, 'worst_channel', channel, loss
    FROM loss_exposure WHERE NOT is_total ORDER BY loss, channel LIMIT 1
)
UNION ALL SELECT 2, 'worst_warehouse', warehouse, nps FROM warehouse_scorecard WHERE sort_order = 1
UNION ALL SELECT 2, 'worst_zone', zone, nps FROM critical_zones WHERE sort_order = 1
UNION ALL SELECT 2, 'strongest_city', city, pearson FROM city_delivery_corr WHERE sort_order = 1
UNION ALL SELECT 3, 'ghost_share', 'all', share_pct FROM ghost_share
UNION ALL SELECT 4, 'overstocked_unloved', category, nps
FROM overstocked_unloved WHERE high_stock AND low_nps
UNION ALL SELECT 5, 'stalest_warehouse', warehouse, review_age_days
FROM stale_warehouses WHERE sort_order = 1
UNION ALL SELECT 5, 'review_ticket_corr', 'all', pearson FROM review_ticket_corr
