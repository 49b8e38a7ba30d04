WITH updates AS (
    SELECT ingest_seq,
        CASE WHEN COLUMNS(* EXCLUDE (ingest_seq)) NOT IN (SELECT token FROM missing_tokens)
            THEN COLUMNS(* EXCLUDE (ingest_seq)) END AS "\0"
    FROM transaction_updates
)
SELECT if(transaction_id IN (SELECT transaction_id FROM sales_cells), 'updated', 'inserted')
    AS outcome, *
FROM updates
WHERE transaction_id IS NOT NULL
QUALIFY ingest_seq = max(ingest_seq) OVER (PARTITION BY transaction_id)
UNION ALL
SELECT 'unchanged', * FROM sales_cells ANTI JOIN updates USING (transaction_id)
