-- Each distinct lead time without its unit, and the two sides of its first hyphen.
SELECT DISTINCT lead_time_days AS cell,
    replace(lower(lead_time_days), 'días', '') AS phrase,
    split_part(phrase, '-', 1) AS range_start,
    substr(phrase, instr(phrase, '-') + 1) AS range_end
FROM inventory_cells
