SELECT
    fecha, grupo,
    sum(gasto_usd) OVER so_far AS gasto_acumulado,
    (sum(calificados) OVER so_far)::BIGINT AS calificados_acumulados,
    gasto_acumulado / nullif(calificados_acumulados, 0) AS cpql_acumulado
FROM experiment_daily
WHERE fecha >= '2026-12-09'
WINDOW so_far AS (PARTITION BY grupo ORDER BY fecha)
