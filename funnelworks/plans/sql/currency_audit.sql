SELECT
    strftime(fecha, '%Y-%m') AS mes, plataforma,
    string_agg(DISTINCT moneda, ',' ORDER BY moneda) AS monedas,
    count(*) FILTER (abs(spend - conversion_usd) > 0.01) AS spend_ne_usd,
    count(*) FILTER (abs(valor_original - spend) > 0.01) AS orig_ne_spend,
    round(min(conversion_mxn / conversion_usd)::DECIMAL(38, 10), 2)::DOUBLE AS tc_mxn_min,
    round(max(conversion_mxn / conversion_usd)::DECIMAL(38, 10), 2)::DOUBLE AS tc_mxn_max,
    round((sum(conversion_mxn) / sum(conversion_usd))::DECIMAL(38, 10), 2)::DOUBLE AS tc_mxn_prom,
    round((sum(conversion_cop) / sum(conversion_usd))::DECIMAL(38, 10))::DOUBLE AS tc_cop_prom,
    round((sum(valor_original) / nullif(sum(conversion_mxn), 0))::DECIMAL(38, 10), 3)::DOUBLE AS orig_sobre_mxn
FROM regional_spend
WHERE pais = 'Mexico' AND fecha BETWEEN '2026-01-01' AND '2026-09-22' AND conversion_usd > 0.05
GROUP BY ALL
