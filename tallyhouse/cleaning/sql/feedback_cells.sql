-- Raw feedback with missing cells as null.
SELECT ingest_seq,
    CASE WHEN COLUMNS(* EXCLUDE (ingest_seq)) NOT IN (SELECT token FROM missing_tokens)
        THEN COLUMNS(* EXCLUDE (ingest_seq)) END AS "\0"
FROM raw_feedback
