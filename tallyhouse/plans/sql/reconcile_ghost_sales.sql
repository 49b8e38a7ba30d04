-- Brute force over all pairs of codes. The built-in distance counts bytes, so it only shortlists.
WITH ghosts AS (
    SELECT DISTINCT sku_id,
        upper(regexp_replace(sku_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS a
    FROM sale_facts
    WHERE is_ghost
), listed AS (
    SELECT sku_id, upper(regexp_replace(sku_id, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g')) AS b
    FROM current_master
), close AS (
    SELECT g.sku_id, l.sku_id AS candidate,
        (g.sku_id <> l.sku_id)::INTEGER + (a <> b)::INTEGER AS gap
    FROM ghosts g
    JOIN listed l ON levenshtein(a, b) <= 4
    WHERE len(list_filter(range(length(a) + 1), lambda n: left(a, n) = left(b, n) AND (
        substr(a, n + 2) IN (substr(b, n + 1), substr(b, n + 2))
        OR substr(a, n + 1) = substr(b, n + 2)
    ))) > 0
    QUALIFY gap = min(gap) OVER (PARTITION BY g.sku_id)
), nearest AS (
    SELECT sku_id, min(gap) AS gap, if(count(*) = 1, min(candidate), NULL) AS resolved_sku
    FROM close
    GROUP BY sku_id
)
SELECT s.sale_seq, s.sku_id,
    CASE WHEN s.sku_id IS NULL THEN 'no_code' WHEN n.gap IS NULL THEN 'unknown'
        WHEN n.gap = 0 THEN 'listed' WHEN n.resolved_sku IS NULL THEN 'ambiguous'
        ELSE 'corrected' END AS resolution,
    n.resolved_sku, m.category, m.warehouse, m.unit_cost::DOUBLE AS unit_cost,
    s.revenue::DOUBLE AS revenue,
    (s.revenue - s.quantity * m.unit_cost - s.shipping_cost)::DOUBLE AS margin
FROM sale_facts s
LEFT JOIN nearest n ON n.sku_id = s.sku_id
LEFT JOIN current_master m ON m.sku_id = n.resolved_sku
WHERE s.is_ghost
