SELECT warehouse, round_even(round(10000 * ticket_rate, 9), 0) / 100 AS ticket_pct
FROM warehouse_means
