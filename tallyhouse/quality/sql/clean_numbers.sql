-- Every clean cell of a column that cleaning fills.
SELECT ingest_seq, unnest(['stock', 'unit_cost', 'lead_time_days']) AS column_name,
    unnest([stock, unit_cost, lead_time_days]) AS clean_value
FROM clean_inventory
UNION ALL SELECT ingest_seq, 'shipping_cost', shipping_cost FROM clean_transactions
UNION ALL
SELECT ingest_seq, unnest(['product_rating', 'age', 'nps']), unnest([product_rating, age, nps])
FROM clean_feedback
