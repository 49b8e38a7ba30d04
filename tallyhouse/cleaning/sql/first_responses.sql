-- The first response per id, within limits but not yet filled.
SELECT * EXCLUDE (kept_seq) REPLACE (
    CASE WHEN product_rating BETWEEN 1 AND 5 THEN product_rating END AS product_rating,
    CASE WHEN age BETWEEN 18 AND 100 THEN age END AS age,
    CASE WHEN nps < -100 THEN -100 WHEN nps > 100 THEN 100 ELSE nps END AS nps
)
FROM typed_responses
WHERE ingest_seq = kept_seq
