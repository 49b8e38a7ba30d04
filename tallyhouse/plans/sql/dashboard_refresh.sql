WITH placed AS (
    SELECT *, unnest([
        {'panel': 'executive_kpis', 'groups': []::VARCHAR[]},
        {'panel': 'monthly_trend', 'groups': [sale_month]},
        {'panel': 'loss_making_skus', 'groups': [sku_id]},
        {'panel': 'online_loss_skus', 'groups': [if(channel = 'Online', sku_id, NULL)]},
        {'panel': 'city_service', 'groups': [city]},
        {'panel': 'critical_zones', 'groups': [city, warehouse]},
        {'panel': 'ghost_revenue', 'groups': [is_ghost::VARCHAR]},
        {'panel': 'channel_profit', 'groups': [channel]},
        {'panel': 'status_volume', 'groups': [shipping_status]},
        {'panel': 'warehouse_scorecard', 'groups': [warehouse]},
        {'panel': 'category_loyalty', 'groups': [category]},
        {'panel': 'category_ratings', 'groups': [category]},
        {'panel': 'warehouse_risk', 'groups': [warehouse]}
    ]) AS place
    FROM (SELECT * FROM sliced_facts UNION ALL BY NAME SELECT filter_id FROM saved_filters)
), figures AS (
    SELECT filter_id, place.panel AS panel, place.groups AS keys,
        coalesce(sum(revenue), 0)::DOUBLE AS revenue, coalesce(sum(margin), 0)::DOUBLE AS margin,
        coalesce(sum(quantity), 0)::DOUBLE AS units, count(transaction_id) AS orders,
        count(*) FILTER (is_ghost) AS ghosts,
        coalesce(sum(revenue) FILTER (is_ghost), 0)::DOUBLE AS unlisted,
        avg(delivery_days) AS days, avg(nps) AS nps, avg(ticket_active::INTEGER) AS tickets,
        avg(review_age_days) AS age, avg(stock) AS stock, avg(product_rating) AS product,
        avg(logistics_rating) AS logistics
    FROM placed
    WHERE list_count(place.groups) = len(place.groups)
    GROUP BY filter_id, place.panel, place.groups
), ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY filter_id, panel
        ORDER BY if(panel LIKE '%skus', margin, round(nps, 9)) NULLS LAST, keys
    ) AS place
    FROM figures
    WHERE panel NOT LIKE '%skus' OR margin < 0
), measured AS (
    SELECT filter_id, panel, keys, CASE panel
        WHEN 'executive_kpis' THEN MAP {'total_revenue': revenue, 'total_margin': margin,
            'margin_pct': 100 * margin / nullif(revenue, 0), 'ghost_sales': ghosts,
            'ghost_revenue': unlisted, 'mean_nps': nps, 'ticket_pct': 100 * tickets}
        WHEN 'monthly_trend' THEN MAP {'revenue': revenue, 'margin': margin}
        WHEN 'loss_making_skus' THEN MAP {'sort_order': place, 'margin': margin, 'revenue': revenue}
        WHEN 'online_loss_skus'
            THEN MAP {'sort_order': place, 'margin': margin, 'revenue': revenue, 'units': units}
        WHEN 'city_service' THEN MAP {'delivery_days': days, 'nps': nps}
        WHEN 'critical_zones' THEN MAP {'sort_order': place, 'delivery_days': days, 'nps': nps,
            'ticket_rate': tickets, 'order_count': orders}
        WHEN 'ghost_revenue' THEN MAP {'revenue': revenue, 'order_count': orders}
        WHEN 'channel_profit' THEN MAP {'revenue': revenue, 'margin': margin}
        WHEN 'status_volume' THEN MAP {'sale_count': orders, 'delivery_days': days}
        WHEN 'warehouse_scorecard' THEN MAP {'sort_order': place, 'delivery_days': days,
            'nps': nps, 'ticket_rate': tickets, 'review_age_days': age}
        WHEN 'category_loyalty' THEN MAP {'sort_order': place, 'stock': stock, 'nps': nps,
            'ticket_rate': tickets, 'margin': margin}
        WHEN 'category_ratings' THEN MAP {'product_rating': product, 'logistics_rating': logistics}
        WHEN 'warehouse_risk'
            THEN MAP {'stock': stock, 'nps': nps, 'ticket_rate': tickets, 'review_age_days': age}
    END AS amounts
    FROM ranked
    WHERE place <= CASE panel WHEN 'loss_making_skus' THEN 15 WHEN 'online_loss_skus' THEN 10
        WHEN 'critical_zones' THEN 15 ELSE place END
)
SELECT filter_id, panel, keys[1] AS group_1, keys[2] AS group_2,
    unnest(map_keys(amounts)) AS measure, unnest(map_values(amounts)) AS amount
FROM measured
