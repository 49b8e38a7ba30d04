SELECT (row_number() OVER (ORDER BY round(nps, 9) NULLS LAST, category))::INTEGER AS sort_order,
    category, stock, nps, ticket_rate, margin
FROM category_means
