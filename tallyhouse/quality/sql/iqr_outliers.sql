WITH quartiles AS (
    SELECT *, (quantile_cont(amount::DOUBLE, 0.25) OVER one_column)::DECIMAL(28, 9) AS q1,
        (quantile_cont(amount::DOUBLE, 0.75) OVER one_column)::DECIMAL(28, 9) AS q3
    FROM raw_numbers
    WHERE column_name IN ('unit_cost', 'delivery_days')
    WINDOW one_column AS (PARTITION BY column_name)
)
SELECT column_name, ingest_seq, q.amount::DOUBLE AS amount,
    if(q.amount < q1, 'low', 'high') AS side,
    (q1 - 1.5 * (q3 - q1))::DOUBLE AS lower_fence, (q3 + 1.5 * (q3 - q1))::DOUBLE AS upper_fence
FROM quartiles q
WHERE q.amount NOT BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1)
