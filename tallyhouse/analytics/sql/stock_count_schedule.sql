WITH valued AS (
    SELECT warehouse, ingest_seq, sku_id,
        (DATE '2026-03-01' - last_review)::INTEGER AS review_age_days,
        stock * unit_cost AS exact_value
    FROM repaired_listings
    WHERE warehouse IS NOT NULL
)
SELECT warehouse,
    (row_number() OVER (
        PARTITION BY warehouse
        ORDER BY review_age_days DESC NULLS FIRST, exact_value DESC NULLS LAST, ingest_seq
    ))::INTEGER AS sort_order,
    ingest_seq, sku_id, review_age_days, exact_value::DOUBLE AS stock_value
FROM valued
QUALIFY sort_order <= 50
