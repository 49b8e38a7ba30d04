WITH RECURSIVE trimmed (category, rounds, costs, initial_count) AS (
    SELECT category, 0, list(unit_cost), count(*)
    FROM fenced_listings
    WHERE unit_cost IS NOT NULL
    GROUP BY category
    UNION ALL
    SELECT category, rounds + 1, list(cost) FILTER (stays), initial_count
    FROM (
        SELECT *,
            (quantile_cont(cost::DOUBLE, 0.25) OVER (PARTITION BY category))::DECIMAL(28, 9) AS q1,
            (quantile_cont(cost::DOUBLE, 0.75) OVER (PARTITION BY category))::DECIMAL(28, 9) AS q3,
            cost BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS stays
        FROM (SELECT category, rounds, initial_count, unnest(costs) AS cost FROM trimmed)
    )
    GROUP BY category, rounds, initial_count
    HAVING NOT bool_and(stays)
), stable AS (
    SELECT * FROM trimmed QUALIFY rounds = max(rounds) OVER (PARTITION BY category)
), measured AS (
    SELECT category, rounds, initial_count, count(*) AS kept_count,
        quantile_cont(cost::DOUBLE, [0.25, 0.5, 0.75]) AS q
    FROM (SELECT category, rounds, initial_count, unnest(costs) AS cost FROM stable)
    GROUP BY ALL
)
SELECT category, rounds, kept_count, initial_count - kept_count AS removed_count,
    q[1] - 1.5 * (q[3] - q[1]) AS lower_fence, q[3] + 1.5 * (q[3] - q[1]) AS upper_fence,
    q[2] AS median_cost
FROM measured
