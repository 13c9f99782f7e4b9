WITH facts AS (
    SELECT
        segments.* EXCLUDE (nid),
        unnest([1, 2, 3, 4, 5]) AS stage,
        unnest([fecha_creacion, fecha_a_pricing, asignado, fecha_cita_agendada, cierre])::DATE AS fecha
    FROM lead_segments AS segments
    JOIN reported_lead_rows USING (nid)
    JOIN official_days USING (nid)
    UNION ALL BY NAME
    SELECT *, 'Paid' AS medio FROM spend_segments
)
SELECT
    fecha, segmento, sub_canal,
    coalesce(spelling, nullif(facts.plataforma, ''), 'Sin plataforma') AS plataforma,
    campana, medio,
    count(*) FILTER (stage = 1) AS creados,
    count(*) FILTER (stage = 2) AS calificados,
    count(*) FILTER (stage = 3) AS asignados,
    count(*) FILTER (stage = 4) AS cita_agendada,
    count(*) FILTER (stage = 5) AS cierres,
    round(sum(coalesce(spend, 0)::DECIMAL(38, 9)), 2)::DOUBLE AS inversion,
    round(sum(coalesce(impresiones, 0)::DECIMAL(38, 9)))::BIGINT AS impresiones,
    round(sum(coalesce(clics, 0)::DECIMAL(38, 9)))::BIGINT AS clics
FROM facts
LEFT JOIN unnest(['Google', 'Facebook', 'Bing', 'TikTok', 'ChatBot']) AS known (spelling)
    ON lower(spelling) = lower(facts.plataforma)
WHERE fecha BETWEEN '2024-01-01' AND '2026-12-27'
GROUP BY ALL
