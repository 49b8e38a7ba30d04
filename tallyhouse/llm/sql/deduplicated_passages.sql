WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), passages AS (
    SELECT *, string_agg(word, ' ') OVER ahead AS passage, count(*) OVER ahead AS passage_words
    FROM placed
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 19 FOLLOWING)
), judged AS (
    SELECT *, passage_words = 20
        AND row_number() OVER (PARTITION BY passage ORDER BY doc_id, place) > 1 AS is_repeat
    FROM passages
), covered AS (
    SELECT *, bool_or(is_repeat) OVER behind AS is_removed
    FROM judged
    WINDOW behind AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
SELECT doc_id, count(word) AS n_words, count(word) FILTER (is_removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM split LEFT JOIN covered USING (doc_id)
GROUP BY doc_id
