SELECT kind, choice, (row_number() OVER (PARTITION BY kind ORDER BY choice))::INTEGER AS sort_order
FROM (
    SELECT 'min_date' AS kind, min(sale_date)::VARCHAR AS choice FROM sale_facts
    UNION SELECT 'max_date', max(sale_date)::VARCHAR FROM sale_facts
    UNION SELECT 'category', category FROM sale_facts
    UNION SELECT 'warehouse', warehouse FROM sale_facts
)
WHERE choice IS NOT NULL
