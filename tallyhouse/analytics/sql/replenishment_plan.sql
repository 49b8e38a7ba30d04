WITH demand AS (
    SELECT sku_id, sum(quantity)::BIGINT AS sold
    FROM kept_sales
    WHERE sale_date BETWEEN DATE '2025-12-02' AND DATE '2026-03-01'
    GROUP BY sku_id
), planned AS (
    SELECT *, coalesce(sold, 0) AS units, units * lead_time_days AS needed,
        90 * (coalesce(reorder_point, 0) - stock) + needed AS shortfall,
        CASE WHEN 90 * stock < needed THEN 'runs_out' WHEN stock <= reorder_point THEN 'reorder'
            WHEN stock > 0 AND units = 0 THEN 'idle' ELSE 'ok' END AS status
    FROM current_master
    LEFT JOIN demand USING (sku_id)
)
SELECT sku_id, warehouse, stock::DOUBLE AS stock, units,
    90 * stock::DOUBLE / nullif(units, 0) AS cover_days, needed::DOUBLE / 90 AS lead_demand, status,
    CASE WHEN status IN ('idle', 'ok') OR shortfall < 0 THEN 0
        ELSE ceil(shortfall::DOUBLE / 90) END::BIGINT AS order_units
FROM planned
