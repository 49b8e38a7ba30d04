SELECT sort_order, sku_id, margin, revenue FROM ranked_skus WHERE margin < 0 AND sort_order <= 15
