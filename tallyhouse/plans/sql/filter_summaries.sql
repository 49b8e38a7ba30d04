-- Each sale counts once in every section. A blank row per filter keeps its headline figures.
-- Without MATERIALIZED, DuckDB 2.0 can stop with an internal error on this plan.
WITH passing AS MATERIALIZED (
    SELECT * FROM sliced_facts
), placed AS (
    SELECT *,
        unnest(['kpi', 'top_margenes_negativos', 'ciudades_nps', 'bodegas_tickets']) AS section,
        unnest(['all', sku_id, city, warehouse]) AS label
    FROM (SELECT * FROM passing UNION ALL BY NAME SELECT filter_id FROM saved_filters)
), figures AS (
    SELECT filter_id, section, label, coalesce(sum(revenue), 0)::DOUBLE AS taken,
        coalesce(sum(margin), 0)::DOUBLE AS earned, count(*) FILTER (is_ghost) AS ghosts,
        coalesce(sum(revenue) FILTER (is_ghost), 0)::DOUBLE AS unlisted, avg(nps) AS score,
        100 * avg(ticket_active::INTEGER) AS tickets
    FROM placed
    WHERE label IS NOT NULL
    GROUP BY filter_id, section, label
), chosen AS (
    SELECT *,
        CASE section WHEN 'ciudades_nps' THEN score WHEN 'bodegas_tickets' THEN tickets
            ELSE earned END AS figure
    FROM figures
    QUALIFY section <> 'top_margenes_negativos'
        OR row_number() OVER (PARTITION BY filter_id, section ORDER BY earned, label) <= 5
)
SELECT filter_id, section,
    unnest(if(section = 'kpi', ['ingreso_total', 'margen_total', 'margen_pct', 'ventas_fantasma',
        'ingreso_fantasma', 'nps_promedio', 'tickets_pct'], [label])) AS entry,
    unnest(if(section = 'kpi',
        [taken, earned, 100 * earned / nullif(taken, 0), ghosts, unlisted, score, tickets],
        [round_even(round(100 * figure, 6), 0) / 100])) AS amount
FROM chosen
