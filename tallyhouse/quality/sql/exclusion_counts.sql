SELECT *,
    CASE dataset
        WHEN 'Inventario' THEN 'Suspect costs are copied out for checking; every listing stays.'
        WHEN 'Transacciones'
            THEN 'Future and non-positive sales are removed; odd delivery times only counted.'
        ELSE 'Only the earliest response with each id stays.'
    END AS reason
FROM (
    SELECT 'Inventario' AS dataset, 'outliers_costos' AS rule, count(*) AS records
    FROM cost_exceptions
    UNION ALL SELECT 'Transacciones', 'fechas_futuras', count(*) FROM excluded_sales WHERE is_future
    UNION ALL SELECT 'Transacciones', 'cantidades_no_positivas', count(*)
    FROM excluded_sales WHERE bad_quantity
    UNION ALL SELECT 'Transacciones', 'rows_removed', count(*) FROM excluded_sales
    UNION ALL SELECT 'Transacciones', 'outliers_entrega', count(*)
    FROM iqr_outliers WHERE column_name = 'delivery_days'
    UNION ALL SELECT 'Feedback', 'duplicates_removed', count(*) FROM excluded_feedback
    UNION ALL SELECT 'Feedback', 'rows_removed', count(*) FROM excluded_feedback
)
