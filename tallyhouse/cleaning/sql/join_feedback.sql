SELECT sale_seq, inventory_seq, transaction_id, nps, product_rating, logistics_rating, ticket_share
FROM truth_table
