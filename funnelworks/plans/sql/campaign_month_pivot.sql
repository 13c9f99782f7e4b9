SELECT
    campana_original,
    coalesce(sum(spend) FILTER (month(fecha) = 5), 0) AS may,
    coalesce(sum(spend) FILTER (month(fecha) = 6), 0) AS jun,
    coalesce(sum(spend) FILTER (month(fecha) = 7), 0) AS jul,
    coalesce(sum(spend) FILTER (month(fecha) = 8), 0) AS ago,
    coalesce(sum(spend) FILTER (month(fecha) = 9), 0) AS sep,
    min(fecha) AS desde, max(fecha) AS hasta
FROM ad_spend
WHERE plataforma = 'Google' AND fecha BETWEEN '2026-05-01' AND '2026-09-22'
GROUP BY ALL
