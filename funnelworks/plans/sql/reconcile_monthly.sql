WITH trusted AS (
    SELECT
        strftime(fecha, '%Y-%m') AS mes, plataforma,
        sum(spend) AS usd_actual, sum(clics) AS clk_actual, sum(impresiones) AS imp_actual
    FROM ad_spend
    WHERE fecha >= '2026-01-01'
    GROUP BY ALL
),
candidate AS (
    SELECT
        mes, plataforma, sum(spend) AS usd_nueva, sum(conversion_mxn) AS mxn_nueva, sum(valor_original) AS orig,
        string_agg(DISTINCT moneda, ',' ORDER BY moneda) AS monedas,
        sum(clics) AS clk_nueva, sum(impresiones) AS imp_nueva
    FROM marked_regional_rows
    WHERE fecha >= '2026-01-01' AND pais = 'Mexico'
    GROUP BY ALL
)
SELECT
    mes, plataforma,
    CASE WHEN candidate.mes IS NULL THEN 'actual' WHEN trusted.mes IS NULL THEN 'regional' ELSE 'ambos' END AS lado,
    usd_actual, usd_nueva,
    round((usd_nueva / nullif(usd_actual, 0) - 1)::DECIMAL(38, 10), 4)::DOUBLE AS dif,
    mxn_nueva,
    round((mxn_nueva / nullif(usd_nueva, 0))::DECIMAL(38, 10), 2)::DOUBLE AS tc,
    orig, monedas, clk_actual, clk_nueva, imp_actual, imp_nueva
FROM trusted
FULL JOIN candidate USING (mes, plataforma)
