SELECT sale_seq, inventory_seq, delivery_days, lead_time_days, delivery_gap_days FROM truth_table
