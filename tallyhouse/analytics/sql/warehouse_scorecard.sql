SELECT (row_number() OVER (ORDER BY round(nps, 9) NULLS LAST, warehouse))::INTEGER AS sort_order,
    * EXCLUDE (stock)
FROM warehouse_means
