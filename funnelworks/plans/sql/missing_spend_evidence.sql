WITH trusted AS (
    SELECT 'Mexico' AS pais, fecha, plataforma, campana_original, spend FROM ad_spend
    UNION ALL
    SELECT 'Colombia', fecha, plataforma, campana_original, spend FROM decode_result_pages
),
empty_days AS (
    SELECT pais, fecha, plataforma, campana_original FROM regional_spend GROUP BY ALL HAVING count(spend) = 0
),
valued AS (
    SELECT empty_days.*, sum(spend) AS actual
    FROM empty_days
    LEFT JOIN trusted USING (pais, fecha, plataforma, campana_original)
    GROUP BY ALL
)
SELECT
    pais, plataforma, strftime(fecha, '%Y-%m') AS mes, count(*) AS dias_campana, count(actual) AS con_respaldo,
    sum(actual) AS spend_actual, min(fecha) AS desde, max(fecha) AS hasta
FROM valued
GROUP BY ALL
