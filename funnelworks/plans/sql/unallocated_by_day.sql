SELECT pais, plataforma, fecha, round(sum(spend::DECIMAL(38, 9)), 2)::DOUBLE AS spend, count(*) AS filas
FROM regional_spend
WHERE fuente IS NULL
GROUP BY ALL
