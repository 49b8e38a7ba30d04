WITH per_sale AS (
    SELECT coalesce(strftime(v.sale_date, '%Y-%m'), 'undated') AS sale_month, v.ingest_seq,
        coalesce(v.quantity * v.unit_price, 0) AS amount,
        (is_future OR bad_quantity)::INTEGER AS excluded, count(f.sale_seq) AS copies,
        count(*) FILTER (is_ghost) AS ghosts
    FROM validated_sales v
    LEFT JOIN sale_facts f ON f.sale_seq = v.ingest_seq
    GROUP BY ALL
)
SELECT sale_month, count(*) AS raw_rows, sum(amount)::DOUBLE AS raw_revenue,
    sum(excluded)::BIGINT AS excluded_rows, sum(excluded * amount)::DOUBLE AS excluded_revenue,
    sum(greatest(copies - 1, 0))::BIGINT AS extra_rows,
    sum(greatest(copies - 1, 0) * amount)::DOUBLE AS extra_revenue,
    sum(copies)::BIGINT AS truth_rows, sum(copies * amount)::DOUBLE AS truth_revenue,
    sum(ghosts * amount)::DOUBLE AS ghost_revenue
FROM per_sale
GROUP BY sale_month
