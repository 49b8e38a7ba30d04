WITH rated AS (SELECT * FROM sale_facts WHERE warehouse IS NOT NULL AND nps IS NOT NULL),
zones AS (
    SELECT city, warehouse, count(*) AS rated_sales, avg(nps) AS nps,
        stddev_samp(nps) / sqrt(count(*)) AS std_error
    FROM rated
    GROUP BY city, warehouse
)
SELECT *, nps - 1.96 * std_error AS lower_bound, nps + 1.96 * std_error AS upper_bound,
    rated_sales >= 30 AND upper_bound < (SELECT avg(nps) FROM rated) AS clearly_worse
FROM zones
