WITH measured AS (
    SELECT
        pais, fecha, plataforma, campana_original, mes, fuente, leftover,
        unnest(['clk', 'imp']) AS measure, unnest([clics, impresiones]) AS amount
    FROM marked_regional_rows
),
days AS (
    SELECT
        pais, fecha, plataforma, campana_original, mes, measure,
        CASE
            WHEN count(*) FILTER (amount <> 0) = 0 THEN 'sin valor'
            WHEN bool_and(leftover) FILTER (amount <> 0) THEN 'solo original'
            WHEN count(*) FILTER (amount <> 0) = 1 THEN 'una fila'
            WHEN count(DISTINCT amount) FILTER (amount <> 0) = 1 AND count(fuente) > 0 THEN 'copiado'
            ELSE 'repartido'
        END AS treatment,
        sum(amount) AS raw,
        if(plataforma = 'Facebook', sum(amount), max(amount)) AS repaired
    FROM measured
    GROUP BY pais, fecha, plataforma, campana_original, mes, measure
),
inflated AS (
    SELECT *, if(mes IS NULL, NULL, sum(raw) OVER monthly / nullif(sum(repaired) OVER monthly, 0)) AS factor
    FROM days
    WINDOW monthly AS (PARTITION BY pais, plataforma, mes, measure)
)
SELECT
    pais, fecha, plataforma, campana_original,
    min(treatment) FILTER (measure = 'clk') AS trato_clics,
    min(raw) FILTER (measure = 'clk') AS cruda_clk,
    min(repaired) FILTER (measure = 'clk') AS corr_clk,
    min(factor) FILTER (measure = 'clk') AS factor_clk,
    min(treatment) FILTER (measure = 'imp') AS trato_impresiones,
    min(raw) FILTER (measure = 'imp') AS cruda_imp,
    min(repaired) FILTER (measure = 'imp') AS corr_imp,
    min(factor) FILTER (measure = 'imp') AS factor_imp
FROM inflated
GROUP BY ALL
