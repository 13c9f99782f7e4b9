SELECT kept.*, copias, versiones
FROM (SELECT DISTINCT ON (nid) * FROM leads ORDER BY ALL) AS kept
JOIN (SELECT nid, count(*) AS copias FROM leads GROUP BY nid) USING (nid)
JOIN (SELECT nid, count(*) AS versiones FROM (SELECT DISTINCT * FROM leads) GROUP BY nid) USING (nid)
