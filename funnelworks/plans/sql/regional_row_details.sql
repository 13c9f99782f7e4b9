SELECT
    *,
    count(fuente) OVER (PARTITION BY pais, fecha, plataforma, campana_original) AS filas_repartidas,
    fuente IS NULL AND filas_repartidas > 0 AS es_original
FROM regional_spend
