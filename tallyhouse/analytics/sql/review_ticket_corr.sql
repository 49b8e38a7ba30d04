SELECT
    CASE WHEN min(review_age_days) < max(review_age_days) AND count(DISTINCT ticket_active) = 2
        THEN corr(review_age_days, ticket_active::INTEGER) END AS pearson,
    count(*) AS pairs
FROM sale_facts
WHERE last_review IS NOT NULL
