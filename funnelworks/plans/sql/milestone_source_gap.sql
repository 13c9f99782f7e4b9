WITH weeks AS (
    SELECT
        lead.fuente_id,
        unnest(['asignado', 'cierre']) AS etapa,
        date_trunc('week', unnest([fecha_primer_asignacion, fecha_cierre]))::DATE AS own,
        date_trunc('week', unnest([asignado, cierre]))::DATE AS official
    FROM dedupe_leads AS lead
    JOIN official_days USING (nid)
),
mentions AS (
    SELECT *, own AS semana, 'lead' AS side FROM weeks
    UNION ALL
    SELECT *, official, 'log' FROM weeks
)
SELECT
    etapa, semana, fuente_id,
    count(*) FILTER (side = 'lead') AS segun_lead,
    count(*) FILTER (side = 'log') AS segun_log,
    count(*) FILTER (side = 'lead' AND own = official) AS ambos,
    segun_lead / nullif(segun_log, 0) - 1 AS exceso
FROM mentions
WHERE semana IS NOT NULL
GROUP BY etapa, semana, fuente_id
