SELECT dataset, stage, row_count, count(*)::INTEGER AS column_count,
    100 * avg(missing_cells) / greatest(row_count, 1) AS null_pct
FROM missing_by_column
GROUP BY dataset, stage, row_count
