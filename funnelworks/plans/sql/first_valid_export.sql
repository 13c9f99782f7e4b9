WITH candidates AS (
    SELECT *, row_number() OVER (PARTITION BY campana ORDER BY fetched_at DESC, prioridad, export_id) AS place
    FROM spend_sheets
),
chosen AS (
    SELECT DISTINCT ON (campana) *
    FROM candidates
    JOIN (SELECT export_id, count(*) AS n, max(fecha) AS ultimo_dia FROM read_spend_sheets GROUP BY 1) USING (export_id)
    ORDER BY place
)
SELECT
    campana, n IS NOT NULL AS ok, export_id, fetched_at, prioridad, coalesce(n, 0) AS filas, ultimo_dia,
    coalesce(place - 1, downloads) AS descartados
FROM (SELECT campana, count(*) AS downloads FROM spend_sheets GROUP BY 1)
LEFT JOIN chosen USING (campana)
