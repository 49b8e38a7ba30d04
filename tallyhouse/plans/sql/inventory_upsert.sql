SELECT sku_id, category, stock::DOUBLE AS stock, unit_cost::DOUBLE AS unit_cost, reorder_point,
    lead_time_days::DOUBLE AS lead_time_days, warehouse, last_review, origin, ingest_seq,
    bool_and(origin = 'update') OVER (PARTITION BY sku_id) AS is_new
FROM standard_listings
WHERE sku_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY sku_id
    ORDER BY if(last_review <= DATE '2026-03-01', last_review, NULL) DESC NULLS LAST,
        origin = 'update' DESC, ingest_seq DESC
) = 1
