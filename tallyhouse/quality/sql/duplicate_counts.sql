WITH sets AS (
    SELECT dataset, is_clean, 'key' AS basis, count(*) AS copies
    FROM staged_rows GROUP BY dataset, is_clean, id
    UNION ALL SELECT dataset, is_clean, 'row', count(*)
    FROM staged_rows GROUP BY dataset, is_clean, record
    UNION ALL SELECT dataset, is_clean, unnest(['key', 'row']), 1 FROM staged_columns
)
SELECT dataset, if(is_clean, 'clean', 'raw') AS stage, basis,
    sum(copies - 1)::BIGINT AS duplicates, count(*) FILTER (copies > 1) AS repeated_sets
FROM sets
GROUP BY dataset, is_clean, basis
