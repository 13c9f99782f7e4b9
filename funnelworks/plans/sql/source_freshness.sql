WITH feeds (tabla, filas, dated, ultimo_dia) AS (
    SELECT 'leads', count(*), count(fecha_creacion), max(fecha_creacion)::DATE FROM leads
    UNION ALL SELECT 'assignments', count(*), count(dia), max(dia) FROM assignments
    UNION ALL SELECT 'stage_log', count(*), count(fecha), max(fecha)::DATE FROM stage_log
    UNION ALL SELECT 'ad_spend', count(*), count(fecha), max(fecha) FROM ad_spend
    UNION ALL SELECT 'regional_spend', count(*), count(fecha), max(fecha) FROM regional_spend
    UNION ALL SELECT 'manual_loads', count(*), count(fecha), max(fecha) FROM manual_loads
)
SELECT
    tabla, filas, filas - dated AS sin_fecha, ultimo_dia,
    (DATE '2026-12-28' - ultimo_dia)::INT AS dias_atraso,
    ultimo_dia IS NULL OR ultimo_dia < '2026-12-27' AS desactualizado
FROM feeds
