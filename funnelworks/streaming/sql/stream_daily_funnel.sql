WITH stages AS (
    SELECT
        nid,
        coalesce(mkt_platform, 'Sin plataforma') AS plataforma,
        coalesce(mkt_campaign_name, '(sin campaña)') AS campana,
        unnest([1, 2, 3]) AS stage,
        unnest([fecha_creacion, fecha_a_pricing, fecha_cita_agendada])::DATE AS fecha
    FROM attributed_lead_rows
)
SELECT
    fecha, plataforma, campana,
    count(DISTINCT nid) FILTER (stage = 1) AS creados,
    count(DISTINCT nid) FILTER (stage = 2) AS calificados,
    count(DISTINCT nid) FILTER (stage = 3) AS citas,
    fecha >= '2026-12-25' AS provisional
FROM stages
WHERE nid IS NOT NULL AND fecha IS NOT NULL
GROUP BY ALL
