SELECT stage AS section, dataset AS subject,
    unnest(['row_count', 'column_count', 'null_pct']) AS measure,
    unnest([row_count, column_count, null_pct]) AS amount, NULL::VARCHAR AS reason
FROM cleaning_audit
UNION ALL SELECT 'nulls_' || stage, dataset, column_name, null_pct, NULL FROM column_nulls
UNION ALL SELECT 'excluded', dataset, rule, records, reason FROM exclusion_counts
UNION ALL SELECT 'health', 'all', stage, score, NULL FROM overall_health
UNION ALL
SELECT 'outputs', output_name, unnest(['row_count', 'control_total']),
    unnest([row_count, control_total]), NULL
FROM control_totals
