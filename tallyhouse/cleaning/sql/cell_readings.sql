-- Each distinct cell text read in every way: as a number, a date and a label.
WITH cells AS (
    SELECT unnest([category, stock, unit_cost, reorder_point, warehouse, last_review]) AS cell
    FROM inventory_cells
    UNION SELECT unnest([phrase, range_start, range_end]) FROM lead_time_phrases
    UNION SELECT unnest([sale_date, quantity, unit_price, shipping_cost, delivery_days,
        shipping_status, city]) FROM sales_cells
    UNION SELECT unnest([product_rating, logistics_rating, age, nps]) FROM feedback_cells
), bare AS (
    SELECT cell, regexp_replace(cell, '^[\t-\r\x85\pZ]+|[\t-\r\x85\pZ]+$', '', 'g') AS stripped
    FROM cells
)
SELECT cell, stripped,
    CASE WHEN regexp_full_match(stripped, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
        THEN TRY_CAST(stripped AS DECIMAL(28, 9)) END AS number,
    CASE WHEN number = floor(number) THEN TRY_CAST(number AS INTEGER)::BIGINT END AS whole,
    CASE WHEN regexp_matches(stripped, '^0000|0000$') THEN NULL
        WHEN regexp_full_match(stripped, '\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4}') THEN stripped
    END AS date_text,
    try_strptime(date_text, ['%d/%m/%Y', '%Y-%m-%d'])::DATE AS day_first,
    try_strptime(date_text, ['%m/%d/%Y', '%Y-%m-%d'])::DATE AS month_first,
    array_to_string(list_transform(
        regexp_extract_all(stripped, '\pL+|\PL+'), lambda run: upper(run[1]) || lower(run[2:])
    ), '') AS title
FROM bare
WHERE cell IS NOT NULL
