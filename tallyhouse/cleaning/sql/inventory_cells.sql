-- The product master and its next export, with missing cells as null.
SELECT origin, ingest_seq,
    CASE WHEN COLUMNS(* EXCLUDE (origin, ingest_seq)) NOT IN (SELECT token FROM missing_tokens)
        THEN COLUMNS(* EXCLUDE (origin, ingest_seq)) END AS "\0"
FROM (
    SELECT 'master' AS origin, * FROM raw_inventory
    UNION ALL BY NAME
    SELECT 'update' AS origin, * FROM inventory_updates
)
