-- The master's rows with the fences of all unit costs.
WITH quartiles AS (
    SELECT * EXCLUDE (origin),
        (quantile_cont(unit_cost::DOUBLE, 0.25) OVER ())::DECIMAL(28, 9) AS q1,
        (quantile_cont(unit_cost::DOUBLE, 0.75) OVER ())::DECIMAL(28, 9) AS q3
    FROM standard_listings
    WHERE origin = 'master'
)
SELECT * EXCLUDE (q1, q3),
    q1 - 1.5 * (q3 - q1) AS lower_fence,
    q3 + 1.5 * (q3 - q1) AS upper_fence,
    coalesce(unit_cost NOT BETWEEN lower_fence AND upper_fence, false) AS is_outlier
FROM quartiles
