WITH visits AS (
    SELECT DISTINCT nid, telefono, fecha_creacion::DATE AS dia FROM leads WHERE telefono <> ''
)
SELECT later.*, max(earlier.dia) AS dia_anterior, min(later.dia - earlier.dia)::INT AS dias
FROM visits AS later
JOIN visits AS earlier USING (telefono)
WHERE earlier.nid <> later.nid AND later.dia - earlier.dia BETWEEN 1 AND 180
GROUP BY ALL
