SELECT tabla, pais, plataforma, count(*) AS filas, min(fecha) AS desde, max(fecha) AS hasta, sum(spend) AS spend
FROM (
    SELECT 'actual' AS tabla, 'Mexico' AS pais, * FROM ad_spend
    UNION ALL BY NAME
    SELECT 'nueva' AS tabla, * FROM regional_spend
)
WHERE fecha >= '2026-01-01'
GROUP BY ALL
