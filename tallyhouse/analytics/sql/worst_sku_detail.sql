SELECT * FROM ranked_skus WHERE margin < 0 AND sort_order <= 5
