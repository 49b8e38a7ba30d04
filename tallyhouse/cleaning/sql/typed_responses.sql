-- All responses typed, with the position of the first response that has the same id.
SELECT f.ingest_seq, f.feedback_id, f.transaction_id, p.number AS product_rating,
    l.whole AS logistics_rating, f.comment_text, f.recommends, f.ticket_text, a.number AS age,
    n.number AS nps,
    coalesce(lower(f.ticket_text) IN ('sí', 'si', '1', 'yes'), false) AS has_ticket,
    min(f.ingest_seq) OVER (PARTITION BY f.feedback_id) AS kept_seq,
    count(*) OVER (PARTITION BY f.feedback_id) - 1 AS repeats
FROM feedback_cells f
LEFT JOIN cell_readings p ON p.cell = f.product_rating
LEFT JOIN cell_readings l ON l.cell = f.logistics_rating
LEFT JOIN cell_readings a ON a.cell = f.age
LEFT JOIN cell_readings n ON n.cell = f.nps
