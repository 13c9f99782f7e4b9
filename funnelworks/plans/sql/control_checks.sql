-- The trusted, the raw regional and the repaired regional table, each against the platforms' totals.
WITH candidates AS (
    SELECT
        tabla, plataforma, strftime(fecha, '%Y-%m') AS mes, true AS has_data,
        sum(COLUMNS(['spend', 'clics', 'impresiones'])::DECIMAL(30, 9))
    FROM (
        SELECT 'ad_spend' AS tabla, * FROM ad_spend
        UNION ALL BY NAME SELECT 'regional_spend' AS tabla, * FROM regional_spend WHERE pais = 'Mexico'
        UNION ALL BY NAME SELECT 'corregida' AS tabla, * FROM rebuild_regional_spend WHERE pais = 'Mexico'
    )
    WHERE fecha BETWEEN '2026-01-01' AND '2026-09-22'
    GROUP BY ALL
),
controls AS (
    SELECT
        tabla, plataforma, mes, true AS has_control, sum(spend_usd::DECIMAL(30, 9)) AS control_spend,
        sum(clics)::BIGINT AS control_clics, sum(impresiones)::BIGINT AS control_impresiones
    FROM (SELECT *, unnest(['ad_spend', 'regional_spend', 'corregida']) AS tabla FROM platform_totals)
    GROUP BY ALL
)
SELECT
    tabla, plataforma, mes, COLUMNS(['spend', 'clics', 'impresiones', 'control_spend'])::DOUBLE,
    control_clics, control_impresiones,
    (200 * abs(spend - control_spend) <= abs(control_spend)) IS TRUE AS spend_ok,
    (200 * abs(clics - control_clics) <= abs(control_clics)) IS TRUE AS clics_ok,
    (200 * abs(impresiones - control_impresiones) <= abs(control_impresiones)) IS TRUE AS impresiones_ok,
    CASE
        WHEN has_control IS NULL THEN 'sin control'
        WHEN has_data IS NULL THEN 'sin datos'
        WHEN spend_ok AND clics_ok AND impresiones_ok THEN 'ok'
        ELSE 'falla'
    END AS estado
FROM candidates
FULL JOIN controls USING (tabla, plataforma, mes)
WHERE plataforma IS NOT NULL AND mes IS NOT NULL
