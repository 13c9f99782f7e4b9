WITH attained AS (
    SELECT
        target.*,
        coalesce(sum(asignados), 0)::BIGINT AS asignados,
        coalesce(sum(inversion), 0) AS inversion_usd,
        coalesce(sum(inversion * tasa), 0) AS inversion_mxn,
        coalesce(sum(inversion) FILTER (tasa IS NULL), 0) AS usd_sin_tasa
    FROM plan_targets AS target
    LEFT JOIN paid_media_daily AS actual
        ON fecha BETWEEN desde AND hasta AND target.segmento IN (actual.segmento, 'TOTAL')
    LEFT JOIN monthly_fx_rates ON mes = strftime(fecha, '%Y-%m')
    GROUP BY ALL
)
SELECT
    *,
    100 * asignados / nullif(meta_asignados, 0) AS pct_asignados,
    100 * inversion_mxn / nullif(meta_inversion_mxn, 0) AS pct_inversion,
    hasta < '2026-12-28' AS cerrado
FROM attained
