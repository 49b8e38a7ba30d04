SELECT feedback_id, ingest_seq, transaction_id, nps::DOUBLE AS nps, has_ticket, repeats
FROM first_responses
