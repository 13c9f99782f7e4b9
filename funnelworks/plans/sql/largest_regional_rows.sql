SELECT
    pais, plataforma, (row_number() OVER by_size)::INT AS puesto,
    fecha, campana_original, area_metropolitana, valor_original, spend, conversion_mxn, conversion_cop, moneda
FROM regional_spend
WHERE valor_original IS NOT NULL
WINDOW by_size AS (
    PARTITION BY pais, plataforma
    ORDER BY
        valor_original DESC, fecha, campana_original, area_metropolitana, spend, conversion_mxn, conversion_cop, moneda
)
QUALIFY puesto <= 5
