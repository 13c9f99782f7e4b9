WITH lags AS (
    SELECT
        fuente_id,
        calificado - creado AS registro_calificacion,
        asignado - calificado AS calificacion_asignacion,
        cita - asignado AS asignacion_cita,
        cierre - calificado AS calificacion_cierre
    FROM lead_milestones
)
SELECT tramo, fuente_id, count(*) AS leads, quantile_cont(dias, 0.5) AS p50, quantile_cont(dias, 0.9) AS p90
FROM lags
UNPIVOT (dias FOR tramo IN (registro_calificacion, calificacion_asignacion, asignacion_cita, calificacion_cierre))
GROUP BY ALL
