WITH trusted AS (
    SELECT plataforma, campana_original, sum(spend) AS usd_actual, sum(clics) AS clk_actual, count(*) AS filas_actual
    FROM ad_spend
    WHERE strftime(fecha, '%Y-%m') = '2026-08'
    GROUP BY ALL
),
candidate AS (
    SELECT
        plataforma, campana_original, producto, sum(spend) AS usd_nueva, sum(clics) AS clk_nueva,
        count(*) AS filas_nueva, count(DISTINCT region) AS regiones
    FROM regional_spend
    WHERE strftime(fecha, '%Y-%m') = '2026-08' AND pais = 'Mexico'
    GROUP BY ALL
)
SELECT
    plataforma, campana_original AS campana, producto,
    CASE WHEN filas_nueva IS NULL THEN 'actual' WHEN filas_actual IS NULL THEN 'regional' ELSE 'ambos' END AS lado,
    usd_actual, usd_nueva, clk_actual, clk_nueva, filas_actual, filas_nueva, regiones,
    greatest(coalesce(usd_actual, 0), coalesce(usd_nueva, 0)) AS usd_mayor
FROM trusted
FULL JOIN candidate USING (plataforma, campana_original)
WHERE plataforma IN ('Google', 'Bing', 'TikTok')
