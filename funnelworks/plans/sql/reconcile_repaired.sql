WITH trusted AS (
    SELECT strftime(fecha, '%Y-%m') AS mes, plataforma, sum(spend) AS usd_actual, sum(clics) AS clk_actual
    FROM ad_spend
    WHERE fecha >= '2026-01-01'
    GROUP BY ALL
),
days AS (
    SELECT
        mes, plataforma,
        sum(spend) FILTER (NOT leftover) AS usd,
        sum(conversion_mxn) FILTER (NOT leftover) AS mxn,
        if(plataforma = 'Facebook', sum(clics) FILTER (NOT leftover), max(clics)) AS clicks
    FROM marked_regional_rows
    WHERE fecha >= '2026-01-01' AND pais = 'Mexico' AND plataforma IS NOT NULL AND campana_original IS NOT NULL
    GROUP BY mes, plataforma, fecha, campana_original
),
candidate AS (
    SELECT mes, plataforma, sum(usd) AS usd_corregida, sum(mxn) AS mxn_corregida, sum(clicks) AS clk_corregida
    FROM days
    GROUP BY ALL
)
SELECT
    mes, plataforma, usd_actual, usd_corregida,
    round((usd_corregida / nullif(usd_actual, 0) - 1)::DECIMAL(38, 10), 4)::DOUBLE AS dif,
    mxn_corregida, clk_actual, clk_corregida
FROM trusted
FULL JOIN candidate USING (mes, plataforma)
