SELECT sort_order, sku_id, round_even(round(100 * margin, 6), 0) / 100 AS margin
FROM ranked_skus
WHERE sort_order <= 5
