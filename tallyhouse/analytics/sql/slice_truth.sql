SELECT filter_id, sale_seq, inventory_seq, transaction_id, sku_id, sale_date, category, warehouse,
    is_ghost, revenue::DOUBLE AS revenue, margin::DOUBLE AS margin, nps::DOUBLE AS nps,
    ticket_active, review_age_days
FROM sliced_facts
