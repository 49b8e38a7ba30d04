SELECT (row_number() OVER (ORDER BY round(nps, 9) NULLS LAST, city, warehouse))::INTEGER
    AS sort_order, *
FROM zone_service
QUALIFY sort_order <= 15
