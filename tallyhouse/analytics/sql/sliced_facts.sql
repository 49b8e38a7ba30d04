-- Each sale once for every saved filter that it passes.
SELECT f.filter_id, s.*
FROM saved_filters f
JOIN sale_facts s
    ON (f.date_from IS NULL OR f.date_to IS NULL OR s.sale_date BETWEEN f.date_from AND f.date_to)
    AND (coalesce(len(f.categories), 0) = 0 OR list_contains(f.categories, s.category))
    AND (coalesce(len(f.warehouses), 0) = 0 OR list_contains(f.warehouses, s.warehouse))
