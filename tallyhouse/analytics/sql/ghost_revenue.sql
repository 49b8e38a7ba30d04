SELECT is_ghost, CASE WHEN is_ghost THEN 'SKU sin catálogo' ELSE 'SKU catalogado' END AS label,
    coalesce(sum(revenue), 0)::DOUBLE AS revenue, count(transaction_id) AS order_count
FROM sale_facts
GROUP BY is_ghost
