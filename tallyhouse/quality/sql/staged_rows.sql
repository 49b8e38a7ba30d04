-- Every raw and clean row as its key, its column names and its cells as text.
WITH encoded AS (
    SELECT 'Inventario' AS dataset, false AS is_clean, sku_id AS id, to_json(t) AS record
    FROM (SELECT * EXCLUDE (origin, ingest_seq) FROM inventory_cells WHERE origin = 'master') t
    UNION ALL SELECT 'Inventario', true, sku_id, to_json(t)
    FROM (SELECT * EXCLUDE (ingest_seq) FROM clean_inventory) t
    UNION ALL SELECT 'Transacciones', false, transaction_id, to_json(t)
    FROM (SELECT * EXCLUDE (ingest_seq) FROM sales_cells) t
    UNION ALL SELECT 'Transacciones', true, transaction_id, to_json(t)
    FROM (SELECT * EXCLUDE (ingest_seq) FROM clean_transactions) t
    UNION ALL SELECT 'Feedback', false, feedback_id, to_json(t)
    FROM (SELECT * EXCLUDE (ingest_seq) FROM feedback_cells) t
    UNION ALL SELECT 'Feedback', true, feedback_id, to_json(t)
    FROM (SELECT * EXCLUDE (ingest_seq) FROM clean_feedback) t
)
SELECT * REPLACE (record::VARCHAR AS record) FROM encoded
