-- Every regional row with its month, and whether it is an original left beside its allocated parts.
SELECT
    *,
    strftime(fecha, '%Y-%m') AS mes,
    fuente IS NULL AND count(fuente) OVER (PARTITION BY pais, fecha, plataforma, campana_original) > 0 AS leftover
FROM regional_spend
