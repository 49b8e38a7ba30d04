SELECT dataset, r.row_count AS raw_rows, c.row_count AS clean_rows, e.records AS excluded_rows,
    round_even(100 * r.null_pct, 0) / 100 AS raw_null_pct,
    round_even(100 * c.null_pct, 0) / 100 AS clean_null_pct,
    r.duplicates AS raw_duplicates, r.score AS raw_health, c.score AS clean_health
FROM dataset_health r
JOIN dataset_health c USING (dataset)
JOIN exclusion_counts e USING (dataset)
WHERE r.stage = 'raw' AND c.stage = 'clean' AND e.rule IN ('outliers_costos', 'rows_removed')
