SELECT * EXCLUDE (delivery_days) FROM warehouse_means
