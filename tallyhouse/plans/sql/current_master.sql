-- The master once its updates are merged in, cleaned by its own fences and medians, in decimals.
WITH merged_master AS (
    SELECT * FROM raw_inventory
    WHERE ingest_seq IN (SELECT ingest_seq FROM inventory_upsert WHERE origin = 'master')
    UNION ALL
    SELECT * FROM inventory_updates
    WHERE ingest_seq IN (SELECT ingest_seq FROM inventory_upsert WHERE origin = 'update')
), cleaned AS (
    WITH raw_inventory AS (SELECT * FROM merged_master)
    SELECT * FROM (
        {repaired_listings}
    )
)
SELECT * FROM cleaned
