SELECT
    CASE WHEN transaction_id IS NULL THEN 'no_sale_id'
        WHEN transaction_id IN (SELECT transaction_id FROM kept_sales) THEN 'matched'
        WHEN transaction_id IN (SELECT transaction_id FROM excluded_sales) THEN 'excluded_sale'
        ELSE 'unknown_sale' END AS outcome,
    count(*) AS responses, count(DISTINCT transaction_id) AS sale_ids,
    count(*) FILTER (has_ticket) AS tickets, avg(nps) AS nps
FROM filled_responses
GROUP BY outcome
