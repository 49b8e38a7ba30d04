SELECT (row_number() OVER (ORDER BY review_age_days DESC NULLS LAST, warehouse))::INTEGER
    AS sort_order, warehouse, review_age_days, 100 * ticket_rate AS ticket_pct, nps
FROM warehouse_means
