WITH sent AS (
    SELECT spelled, fecha, sum(spend) AS spend
    FROM ad_spend
    JOIN platform_spellings ON raw = plataforma
    WHERE fecha BETWEEN '2024-01-01' AND '2026-12-27' AND spelled <> 'Sin plataforma'
    GROUP BY ALL
),
silent AS (
    SELECT *, fecha - (row_number() OVER (PARTITION BY spelled ORDER BY fecha))::INT AS run
    FROM (
        SELECT spelled, unnest(generate_series(min(fecha), DATE '2026-12-27', INTERVAL 1 DAY))::DATE AS fecha
        FROM sent
        GROUP BY spelled
    )
    ANTI JOIN sent USING (spelled, fecha)
),
arrived AS (
    SELECT spelled, fecha_creacion::DATE AS fecha, count(*) AS n
    FROM lead_sources
    JOIN platform_spellings ON raw = plataforma
    WHERE es_paid
    GROUP BY ALL
)
SELECT
    days.spelled AS plataforma, desde, max(days.fecha) AS hasta, count(*) AS dias, hasta = '2026-12-27' AS abierto,
    coalesce(sum(n), 0)::BIGINT AS leads, coalesce(sum(twin.spend), 0) AS spend_estimado
FROM (SELECT *, min(fecha) OVER (PARTITION BY spelled, run) AS desde FROM silent) AS days
LEFT JOIN arrived USING (spelled, fecha)
LEFT JOIN sent AS twin
    ON twin.spelled = days.spelled AND twin.fecha BETWEEN desde - 7 AND desde - 1
    AND isodow(twin.fecha) = isodow(days.fecha)
GROUP BY days.spelled, desde
