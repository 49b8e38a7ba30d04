SELECT sale_seq, inventory_seq, ticket_share, ticket_active FROM sale_facts
