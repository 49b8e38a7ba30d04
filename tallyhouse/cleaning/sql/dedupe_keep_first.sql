SELECT feedback_id, ingest_seq, repeats FROM first_responses
