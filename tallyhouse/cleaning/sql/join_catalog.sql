SELECT sale_seq, inventory_seq, sku_id, catalog_match, is_ghost FROM truth_table
