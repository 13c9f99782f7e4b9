SELECT
    CASE WHEN fecha IS NULL THEN 'total' ELSE 'dia' END AS nivel, fecha,
    count(DISTINCT nid) AS registros,
    count(fecha_primer_calificacion) AS calificados,
    count(fecha_primer_asignacion) AS asignados
FROM (SELECT *, fecha_creacion::DATE AS fecha FROM attributed_lead_rows)
WHERE nid IS NOT NULL AND fuente_id = 3 AND mkt_platform = 'Google' AND fecha BETWEEN '2026-08-24' AND '2026-09-04'
GROUP BY ROLLUP (fecha)
