SELECT false AS is_total, channel, count(*) AS sale_count, sum(margin)::DOUBLE AS loss
FROM sale_facts
WHERE margin < 0 AND channel IS NOT NULL
GROUP BY channel
UNION ALL
SELECT true, NULL, count(*), coalesce(sum(margin), 0)::DOUBLE FROM sale_facts WHERE margin < 0
