WITH picks AS (
    SELECT DISTINCT ON (pais, plataforma) *
    FROM repair_allocated_spend
    WHERE strftime(fecha, '%Y-%m') = '2026-08' AND spend_duplicado > 0
    ORDER BY round(spend_duplicado::DECIMAL(38, 9), 2) DESC, fecha, campana_original
)
SELECT
    'resumen' AS tipo, pais, plataforma, fecha, campana_original, NULL AS area_metropolitana, NULL AS fuente,
    spend, spend_duplicado, clics, impresiones, filas_repartidas
FROM picks
UNION ALL
SELECT
    'detalle', pais, plataforma, fecha, campana_original, area_metropolitana, fuente,
    spend, NULL, clics, impresiones, NULL
FROM regional_spend AS raw
SEMI JOIN picks
    ON raw.fecha = picks.fecha
    AND raw.pais IS NOT DISTINCT FROM picks.pais
    AND raw.plataforma IS NOT DISTINCT FROM picks.plataforma
    AND raw.campana_original IS NOT DISTINCT FROM picks.campana_original
