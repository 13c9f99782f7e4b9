SELECT
    pais, plataforma,
    round(sum(spend::DECIMAL(38, 9)), 2)::DOUBLE AS cruda,
    round(sum(if(leftover, 0, spend)::DECIMAL(38, 9)), 2)::DOUBLE AS corregida,
    round(sum(conversion_mxn::DECIMAL(38, 9)), 2)::DOUBLE AS mxn,
    count(*) FILTER (leftover) AS originales
FROM marked_regional_rows
WHERE fecha BETWEEN '2026-09-01' AND '2026-09-22'
GROUP BY ALL
