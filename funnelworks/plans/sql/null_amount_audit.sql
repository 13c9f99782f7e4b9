SELECT
    pais, plataforma, strftime(fecha, '%Y-%m') AS mes, count(*) AS filas,
    count(*) - count(spend) AS spend_null,
    count(*) - count(conversion_mxn) AS mxn_null,
    count(*) - count(conversion_cop) AS cop_null,
    coalesce(sum(spend) FILTER (conversion_mxn IS NULL), 0) AS usd_sin_mxn,
    min(fecha) FILTER (conversion_mxn IS NULL) AS desde,
    max(fecha) FILTER (conversion_mxn IS NULL) AS hasta
FROM regional_spend
WHERE fecha BETWEEN '2026-01-01' AND '2026-09-22'
GROUP BY ALL
