SELECT sale_seq, inventory_seq, last_review, review_age_days FROM sale_facts
