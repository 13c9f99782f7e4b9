WITH compared AS (
    SELECT
        dia AS fecha, segmento, dia - 7 AS gemelo,
        coalesce(sum(report.creados) FILTER (report.fecha = dia), 0)::BIGINT AS creados,
        coalesce(sum(report.creados) FILTER (report.fecha < dia), 0)::BIGINT AS creados_base,
        coalesce(sum(report.calificados) FILTER (report.fecha = dia), 0)::BIGINT AS calificados,
        coalesce(sum(report.calificados) FILTER (report.fecha < dia), 0)::BIGINT AS calificados_base,
        coalesce(sum(report.inversion) FILTER (report.fecha = dia), 0) AS inversion,
        coalesce(sum(report.inversion) FILTER (report.fecha < dia), 0) AS inversion_base
    FROM unnest([DATE '2026-11-17', DATE '2026-11-18', DATE '2026-11-19']) AS incident (dia)
    JOIN paid_media_daily AS report ON report.fecha IN (dia, dia - 7)
    GROUP BY dia, segmento
)
SELECT
    *,
    creados - creados_base AS dif_creados,
    calificados - calificados_base AS dif_calificados,
    100 * dif_creados / nullif(creados_base, 0) AS pct_creados
FROM compared
