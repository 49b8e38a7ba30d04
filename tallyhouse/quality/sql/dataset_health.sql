SELECT d.dataset, d.stage, row_count, duplicates, null_pct,
    round_even(100 * greatest(100 - null_pct - 100 * duplicates / greatest(row_count, 1), 0), 0)
        / 100 AS score
FROM duplicate_counts d
JOIN table_profile p ON p.dataset = d.dataset AND (p.stage = 'before') = (d.stage = 'raw')
WHERE basis = if(d.dataset = 'Feedback' AND d.stage = 'raw', 'key', 'row')
