WITH totals AS (
    SELECT
        periodo, coalesce(report.segmento, 'TOTAL') AS segmento,
        sum(COLUMNS(['creados', 'calificados', 'asignados', 'cita_agendada', 'cierres']))::BIGINT,
        sum(inversion) AS inversion
    FROM (SELECT *, date_trunc('week', fecha)::DATE AS periodo FROM paid_media_daily) AS report
    GROUP BY periodo, ROLLUP (report.segmento)
)
SELECT
    *,
    inversion / nullif(creados, 0) AS cpl, inversion / nullif(calificados, 0) AS cpql,
    inversion / nullif(asignados, 0) AS cpla, inversion / nullif(cita_agendada, 0) AS cpca
FROM totals
