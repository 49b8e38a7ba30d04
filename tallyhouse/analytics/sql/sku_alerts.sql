WITH sold AS (
    SELECT inventory_seq AS ingest_seq, count(*) AS sale_count, avg(nps) AS nps,
        avg(ticket_active::INTEGER) AS ticket_rate
    FROM sale_facts
    GROUP BY inventory_seq
)
SELECT ingest_seq, sku_id, category, stock, coalesce(sale_count, 0) AS sale_count, nps, ticket_rate,
    coalesce(stock > median(stock) OVER (PARTITION BY category), false) AS high_stock,
    coalesce(round(nps, 9) < 0, false) AS low_nps,
    coalesce(ticket_rate > (SELECT avg(ticket_active::INTEGER) FROM sale_facts), false)
        AS many_tickets
FROM clean_inventory
LEFT JOIN sold USING (ingest_seq)
