-- Rows and missing cells of every raw and clean column.
SELECT dataset, if(is_clean, 'after', 'before') AS stage, column_name, count(record) AS row_count,
    count(record) - count(json_extract_string(record, '$.' || column_name)) AS missing_cells
FROM staged_columns
LEFT JOIN staged_rows USING (dataset, is_clean)
GROUP BY dataset, is_clean, column_name
