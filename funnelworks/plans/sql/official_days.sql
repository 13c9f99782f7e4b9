-- Each lead's first assignment and first closing according to the logs.
SELECT
    nid,
    (SELECT min(dia) FROM assignments WHERE nid = lead.nid AND pais = 'mexico') AS asignado,
    (SELECT min(fecha)::DATE FROM stage_log WHERE nid = lead.nid AND valor = 'Cierre - Comprado') AS cierre
FROM (SELECT DISTINCT nid FROM leads) AS lead
