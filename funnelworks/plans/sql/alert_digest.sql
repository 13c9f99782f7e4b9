WITH runs AS (
    SELECT dia, (SELECT max(fecha) FROM missing_price_by_ad WHERE fuente = 'Web' AND fecha <= dia) AS ultimo_dia
    FROM (SELECT unnest(generate_series(DATE '2026-12-01', DATE '2026-12-28', INTERVAL 1 DAY))::DATE AS dia)
)
SELECT
    dia, count(tipo) AS activas, count(*) FILTER (nueva) AS nuevas, ultimo_dia,
    ultimo_dia IS NULL OR ultimo_dia < dia - 1 AS desactualizado,
    CASE
        WHEN desactualizado THEN 'desactualizado'
        WHEN nuevas > 0 THEN 'nuevas'
        WHEN isodow(dia) = 1 AND activas > 0 THEN 'lunes'
    END AS motivo,
    motivo IS NOT NULL AS enviar,
    coalesce(
        string_agg(DISTINCT canal, ', ' ORDER BY canal) FILTER (nueva),
        string_agg(DISTINCT canal, ', ' ORDER BY canal),
        ''
    ) AS canales
FROM runs
LEFT JOIN active_alert_days USING (dia)
GROUP BY dia, ultimo_dia
