SELECT stage, round_even(100 * (100 - avg(null_pct)), 0) / 100 AS score
FROM table_profile
GROUP BY stage
