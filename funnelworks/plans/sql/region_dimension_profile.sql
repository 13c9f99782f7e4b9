SELECT
    pais, plataforma, count(*) AS filas,
    count(*) FILTER (coalesce(region, 'desconocida') = 'desconocida') AS sin_region,
    count(DISTINCT region) AS regiones,
    count(DISTINCT area_metropolitana) AS areas,
    array_to_string(list_sort(list(DISTINCT coalesce(fuente, 'NULL'))), ',') AS fuentes
FROM regional_spend
WHERE strftime(fecha, '%Y-%m') = '2026-08'
GROUP BY ALL
