-- Trusted, raw and repaired monthly totals of both countries, each platform up to its cutoff.
WITH audited AS (
    SELECT *, strftime(fecha, '%Y-%m') AS mes
    FROM (
        SELECT 'trusted' AS kind, 'Mexico' AS pais, * FROM ad_spend
        UNION ALL BY NAME SELECT 'trusted' AS kind, 'Colombia' AS pais, * FROM decode_result_pages
        UNION ALL BY NAME SELECT 'raw' AS kind, * FROM regional_spend
        UNION ALL BY NAME SELECT 'repaired' AS kind, * FROM repair_allocated_spend
    )
    WHERE fecha BETWEEN '2026-01-01' AND '2026-09-22'
        OR (fecha = '2026-09-23' AND pais = 'Mexico' AND plataforma IN ('Google', 'Bing'))
),
trusted AS (
    SELECT
        pais, mes, plataforma, round(sum(spend::DECIMAL(38, 9)), 2)::DOUBLE AS act_spend,
        sum(clics) AS act_clk, sum(impresiones) AS act_imp
    FROM audited
    WHERE kind = 'trusted'
    GROUP BY ALL
),
candidate AS (
    SELECT
        pais, mes, plataforma,
        round(sum(spend::DECIMAL(38, 9)) FILTER (kind = 'raw'), 2)::DOUBLE AS cruda_spend,
        sum(clics) FILTER (kind = 'raw') AS cruda_clk,
        sum(impresiones) FILTER (kind = 'raw') AS cruda_imp,
        round(sum(conversion_mxn::DECIMAL(38, 9)), 2)::DOUBLE AS cruda_mxn,
        round(sum(valor_original::DECIMAL(38, 9)), 2)::DOUBLE AS cruda_orig,
        round(sum(conversion_cop::DECIMAL(38, 6)))::DOUBLE AS cruda_cop,
        string_agg(DISTINCT moneda, ',' ORDER BY moneda) AS monedas,
        count(*) FILTER (kind = 'raw') AS filas,
        round(sum(spend::DECIMAL(38, 9)) FILTER (kind = 'repaired'), 2)::DOUBLE AS corr_spend,
        sum(clics) FILTER (kind = 'repaired') AS corr_clk,
        sum(impresiones) FILTER (kind = 'repaired') AS corr_imp,
        round(sum(spend_duplicado::DECIMAL(38, 9)), 2)::DOUBLE AS spend_duplicado
    FROM audited
    WHERE kind <> 'trusted'
    GROUP BY ALL
)
SELECT
    pais, mes, plataforma,
    CASE WHEN candidate.mes IS NULL THEN 'actual' WHEN trusted.mes IS NULL THEN 'regional' ELSE 'ambos' END AS lado,
    trusted.* EXCLUDE (pais, mes, plataforma),
    candidate.* EXCLUDE (pais, mes, plataforma)
FROM trusted
FULL JOIN candidate USING (pais, mes, plataforma)
