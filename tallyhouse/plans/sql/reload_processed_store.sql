-- A clean label that looks like a missing cell, such as the warehouse NA, does not survive CSV.
SELECT * REPLACE (
    CASE WHEN shipping_status NOT IN (SELECT token FROM missing_tokens) THEN shipping_status END
        AS shipping_status,
    CASE WHEN city NOT IN (SELECT token FROM missing_tokens) THEN city END AS city,
    CASE WHEN category NOT IN (SELECT token FROM missing_tokens) THEN category END AS category,
    CASE WHEN warehouse NOT IN (SELECT token FROM missing_tokens) THEN warehouse END AS warehouse
)
FROM truth_table
