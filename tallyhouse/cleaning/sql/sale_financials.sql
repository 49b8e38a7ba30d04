SELECT sale_seq, inventory_seq, quantity, unit_price, revenue, unit_cost, shipping_cost, margin,
    margin_pct
FROM truth_table
