WITH cells AS (
    SELECT *, unnest(generate_series(DATE '2026-12-01', DATE '2026-12-27', INTERVAL 1 DAY))::DATE AS fecha
    FROM (VALUES ('DP', 'FB_Sitio_Ensayo_DP'), ('SEG', 'FB_Sitio_Ensayo_SEG')) AS arms (grupo, campana)
),
enrolled AS (
    SELECT *, fecha_creacion::DATE AS dia
    FROM leads
    WHERE fecha_creacion >= '2026-12-01' AND campana_mercadeo IN (SELECT campana FROM cells)
),
traits AS (
    SELECT
        *,
        nid IN (SELECT nid FROM enrolled JOIN repeat_leads USING (nid, telefono, dia)) AS repeated,
        nid IN (SELECT nid FROM deals WHERE ask_price IS NOT NULL) AS priced
    FROM enrolled
    LEFT JOIN official_days USING (nid)
),
costs AS (
    SELECT
        cells.fecha, grupo, cells.campana,
        round(sum(coalesce(spend, 0)::DECIMAL(38, 9)), 2)::DOUBLE AS gasto_usd,
        sum(coalesce(impresiones, 0)) AS impresiones,
        sum(coalesce(clics, 0)) AS clics
    FROM cells
    LEFT JOIN ad_spend ON ad_spend.fecha = cells.fecha AND campana_original = cells.campana
    GROUP BY ALL
)
SELECT
    costs.*,
    count(*) FILTER (dia = fecha) AS leads,
    count(*) FILTER (dia = fecha AND zona_activa = 0) AS fuera_zona,
    count(*) FILTER (dia = fecha AND repeated) AS repetidos,
    count(*) FILTER (dia = fecha AND priced) AS ask_price,
    count(*) FILTER (fecha_a_pricing::DATE = fecha) AS calificados,
    count(*) FILTER (least(fecha_a_pricing, fecha_primer_calificacion)::DATE = fecha) AS calif_mm_inmo,
    count(*) FILTER (fecha_primer_calificacion::DATE = fecha AND fecha_a_pricing IS NULL) AS calif_inmo,
    count(*) FILTER (asignado = fecha) AS asignados,
    count(*) FILTER (fecha_cita_agendada::DATE = fecha) AS citas,
    count(*) FILTER (cierre = fecha) AS cierres
FROM costs
LEFT JOIN traits ON campana_mercadeo = campana
GROUP BY ALL
