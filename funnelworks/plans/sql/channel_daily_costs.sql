WITH cohorts AS (
    SELECT
        fecha, coalesce(mkt_platform, 'Chatbot') AS platform, coalesce(mkt_channel_medium, 'WEB Paid') AS medium,
        count(DISTINCT nid) AS registros, count(fecha_primer_calificacion) AS calificados,
        count(DISTINCT assigned_nid) AS asignados, count(fecha_cita_agendada) AS citas,
        count(DISTINCT closed_nid) AS cierres
    FROM channel_lead_pairs
    GROUP BY ALL
),
costs AS (
    SELECT DISTINCT ON (fecha)
        fecha, fuente_gasto, sum(spend) AS spend, sum(clics) AS clics, sum(impresiones) AS impresiones
    FROM (
        SELECT *, 'conector' AS fuente_gasto FROM ad_spend
        UNION ALL BY NAME
        SELECT *, 'manual' AS fuente_gasto FROM manual_spend_upsert
    )
    WHERE contains(lower(campana_original), 'chatbot')
    GROUP BY fecha, fuente_gasto
    ORDER BY fecha, fuente_gasto = 'manual'
)
SELECT
    fecha AS dia, platform AS mkt_platform, medium AS mkt_channel_medium, fuente_gasto, spend, clics, impresiones,
    registros, calificados, asignados, citas, cierres,
    round((spend / nullif(registros, 0))::DECIMAL(38, 10), 2)::DOUBLE AS cpl,
    round((spend / nullif(calificados, 0))::DECIMAL(38, 10), 2)::DOUBLE AS cpql,
    round((spend / nullif(citas, 0))::DECIMAL(38, 10), 2)::DOUBLE AS cpca,
    round((100 * calificados / nullif(registros, 0))::DECIMAL(38, 10), 1)::DOUBLE AS cvr_pct,
    round((100 * clics / nullif(impresiones, 0))::DECIMAL(38, 10), 2)::DOUBLE AS ctr_pct
FROM cohorts
FULL JOIN costs USING (fecha)
WHERE fecha >= '2026-09-08'
