WITH amounts AS (
    SELECT 'Mexico' AS pais, fecha, plataforma, campana_original, 'control' AS side, spend FROM ad_spend
    UNION ALL
    SELECT 'Colombia', fecha, plataforma, campana_original, 'control', spend FROM decode_result_pages
    UNION ALL
    SELECT pais, fecha, plataforma, campana_original, 'cruda', spend FROM regional_spend
    UNION ALL
    SELECT pais, fecha, plataforma, campana_original, 'corregida', spend FROM rebuild_regional_spend
),
days AS (
    SELECT
        pais, fecha, plataforma, campana_original,
        round(sum(amount) FILTER (side = 'control'), 6) AS trusted,
        round(sum(amount) FILTER (side = 'cruda'), 6) AS raw,
        round(sum(amount) FILTER (side = 'corregida'), 6) AS rebuilt
    FROM (SELECT *, coalesce(spend, 0)::DECIMAL(30, 10) AS amount FROM amounts)
    WHERE fecha >= '2026-01-01' AND pais IN ('Mexico', 'Colombia')
    GROUP BY ALL
)
SELECT
    pais, fecha, plataforma, campana_original,
    trusted::DOUBLE AS control, raw::DOUBLE AS cruda, rebuilt::DOUBLE AS corregida,
    (coalesce(rebuilt, 0) - coalesce(trusted, 0))::DOUBLE AS dif,
    (abs(raw - trusted) <= 0.005 * abs(trusted)) IS TRUE AS cruda_ok,
    CASE
        WHEN trusted IS NULL THEN 'sin control'
        WHEN rebuilt IS NULL THEN 'sin datos'
        WHEN abs(rebuilt - trusted) <= 0.005 * abs(trusted) THEN 'ok'
        ELSE 'falla'
    END AS estado
FROM days
