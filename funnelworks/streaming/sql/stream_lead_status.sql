SELECT DISTINCT ON (nid)
    nid, valor AS estado, fecha AS estado_desde,
    (min(fecha) FILTER (valor = 'Cierre - Comprado') OVER (PARTITION BY nid))::DATE AS dia_cierre
FROM stage_log
WHERE nid IS NOT NULL AND fecha IS NOT NULL AND valor IS NOT NULL
ORDER BY fecha DESC, valor DESC
