SELECT plataforma, coalesce(sum(spend) FILTER (day(fecha) <= 22), 0) AS al22, coalesce(sum(spend), 0) AS al23
FROM ad_spend
WHERE fecha BETWEEN '2026-09-01' AND '2026-09-23'
GROUP BY ALL
