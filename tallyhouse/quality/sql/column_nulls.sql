SELECT * EXCLUDE (row_count),
    round_even(10000 * missing_cells / greatest(row_count, 1), 0) / 100 AS null_pct
FROM missing_by_column
