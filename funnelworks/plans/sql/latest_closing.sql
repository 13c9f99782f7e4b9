SELECT
    nid, max(fecha) AS ultimo_cierre, max(fecha)::DATE AS dia_cierre, min(fecha) AS primer_cierre,
    count(*) AS cierres
FROM stage_log
WHERE nid IS NOT NULL AND valor = 'Cierre - Comprado'
GROUP BY nid
