WITH candidate AS (
    SELECT
        campana_original, fecha, sum(spend) AS nueva, count(*) AS filas,
        count(*) - count(fuente) AS filas_sin_fuente,
        coalesce(sum(spend) FILTER (fuente IS NULL), 0) AS spend_sin_fuente,
        coalesce(sum(spend) FILTER (area_metropolitana = 'otros'), 0) AS spend_otros,
        array_to_string(list_sort(list(DISTINCT coalesce(fuente, 'NULL'))), ',') AS fuentes
    FROM regional_spend
    WHERE pais = 'Mexico'
    GROUP BY ALL
)
SELECT
    campana_original, fecha, actual, nueva, nueva / nullif(actual, 0) AS ratio, filas, filas_sin_fuente,
    spend_sin_fuente, spend_otros, nueva - spend_otros AS spend_sin_otros, fuentes
FROM (SELECT campana_original, fecha, sum(spend) AS actual FROM ad_spend GROUP BY ALL)
FULL JOIN candidate USING (campana_original, fecha)
WHERE campana_original IS NOT NULL AND fecha IS NOT NULL
