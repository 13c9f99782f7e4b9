WITH totals AS (
    SELECT
        ventana, plataforma, campana, sum(inversion::DECIMAL(38, 2))::DOUBLE AS inversion,
        sum(creados)::BIGINT AS creados, sum(calificados)::BIGINT AS calificados
    FROM (SELECT *, unnest(['acumulado', '7d']) AS ventana FROM paid_media_daily)
    WHERE segmento = 'WEB Paid' AND (ventana = 'acumulado' OR fecha >= '2026-12-21')
    GROUP BY ALL
)
SELECT
    *,
    inversion / nullif(creados, 0) AS cpl,
    inversion / nullif(calificados, 0) AS cpql,
    CASE
        WHEN calificados < 5 THEN 'sin veredicto'
        WHEN cpql < 51 THEN 'exitoso'
        WHEN cpql <= 71 THEN 'esperado'
        ELSE 'no exitoso'
    END AS veredicto
FROM totals
