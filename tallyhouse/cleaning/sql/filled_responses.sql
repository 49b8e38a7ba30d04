-- The clean feedback, in decimals.
SELECT * EXCLUDE (repeats) REPLACE (
    coalesce(product_rating, (median(product_rating::DOUBLE) OVER ())::DECIMAL(28, 9))
        AS product_rating,
    coalesce(age, (median(age::DOUBLE) OVER ())::DECIMAL(28, 9)) AS age,
    coalesce(nps, (median(nps::DOUBLE) OVER ())::DECIMAL(28, 9)) AS nps
)
FROM first_responses
