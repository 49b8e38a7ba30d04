-- Brute force over all pairs. The built-in distance counts bytes, so it only shortlists; one
-- edit of a code point changes at most four bytes.
WITH ghosts AS (
    SELECT sku_id, count(*) AS sale_count,
        upper(regexp_replace(sku_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS a
    FROM sale_facts
    WHERE is_ghost
    GROUP BY sku_id
), listed AS (
    SELECT DISTINCT sku_id,
        upper(regexp_replace(sku_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS b
    FROM repaired_listings
), close AS (
    SELECT g.sku_id AS ghost_sku, l.sku_id AS candidate, (a <> b)::INTEGER AS distance, sale_count
    FROM ghosts g
    JOIN listed l ON levenshtein(a, b) <= 4
    WHERE len(list_filter(range(length(a) + 1), lambda n: left(a, n) = left(b, n) AND (
        substr(a, n + 2) IN (substr(b, n + 1), substr(b, n + 2))
        OR substr(a, n + 1) = substr(b, n + 2)
    ))) > 0
    QUALIFY distance = min(distance) OVER (PARTITION BY g.sku_id)
)
SELECT ghost_sku, min(candidate) AS matched_sku, distance, count(*) AS candidate_count, sale_count
FROM close
GROUP BY ghost_sku, distance, sale_count
