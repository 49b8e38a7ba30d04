WITH entries (entry, field, decision, counted, method, skewed, wording) AS (VALUES
    (1, 'inventory: unit_cost', 'Marcar como excluidos', ['outliers_costos'], 'IQR y costo <= 0',
        NULL, 'A cost that is not positive or far from all others needs checking at its source.'),
    (2, 'sales: quantity, sale_date', 'Eliminar', ['cantidades_no_positivas', 'fechas_futuras'],
        'Reglas de validez', NULL,
        'A sale of no units, or on a day still to come, would misstate revenue and margin.'),
    (3, 'feedback: feedback_id', 'Eliminar duplicados', ['duplicates_removed'],
        'Conservar primera ocurrencia', NULL,
        'A response that was sent twice must not weigh twice in scores and ticket rates.'),
    (4, 'inventory: stock, lead_time_days', 'Imputar faltantes', ['stock', 'lead_time_days'],
        'Mediana', 'stock', NULL),
    (5, 'inventory: unit_cost', 'Imputar faltantes', ['no_cost'], 'Mediana', 'unit_cost', NULL),
    (6, 'sales: shipping_cost', 'Imputar faltantes', ['shipping_cost'], 'Mediana', 'shipping_cost',
        NULL),
    (7, 'feedback: product_rating, age', 'Imputar faltantes o fuera de rango',
        ['product_rating', 'age'], 'Mediana', NULL,
        'The median of the valid answers is itself on the scale and keeps the response usable.'),
    (8, 'sales: shipping_status', 'Imputar faltantes', ['shipping_status'], 'Categoria Desconocido',
        NULL, 'Calling the status unknown keeps the sale without claiming that it was delivered.')
), counts AS (
    SELECT rule AS name, records FROM exclusion_counts
    UNION ALL SELECT column_name, missing_cells FROM missing_by_column WHERE stage = 'before'
    UNION ALL SELECT 'no_cost', count(*) FROM fenced_listings WHERE unit_cost IS NULL
)
SELECT entry, field, decision,
    (SELECT sum(records) FROM counts WHERE list_contains(counted, name))::BIGINT AS records,
    method, skewness,
    CASE WHEN wording IS NOT NULL THEN wording
        WHEN skewness IS NULL THEN 'Too few values to judge their shape; the median is safe.'
        WHEN shape = 'asimetrica'
            THEN printf('With a skewness of %.2f, the tail would drag a mean.', skewness)
        ELSE printf('With a skewness of %.2f, the median is close to the mean.', skewness)
    END AS justification
FROM entries
LEFT JOIN skew_diagnosis ON column_name = skewed
