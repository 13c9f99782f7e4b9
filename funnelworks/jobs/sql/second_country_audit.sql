WITH trusted AS (
    SELECT
        plataforma, strftime(fecha, '%Y-%m') AS mes,
        count(*) AS n, min(fecha) AS desde, max(fecha) AS hasta, sum(spend::DECIMAL(30, 12)) AS total
    FROM decode_result_pages
    WHERE fecha BETWEEN '2026-01-01' AND '2026-09-22'
    GROUP BY ALL
),
regional AS (
    SELECT
        plataforma, mes, count(*) AS n, count(*) FILTER (leftover) AS leftovers, sum(spend::DECIMAL(30, 12)) AS total,
        sum(valor_original) FILTER (conversion_cop IS NOT NULL)
            / nullif(sum(conversion_cop) FILTER (valor_original IS NOT NULL), 0) AS ratio
    FROM marked_regional_rows
    WHERE pais = 'Colombia' AND fecha BETWEEN '2026-01-01' AND '2026-09-22'
    GROUP BY ALL
)
SELECT
    coalesce(trusted.plataforma, regional.plataforma) AS plataforma, coalesce(trusted.mes, regional.mes) AS mes,
    coalesce(trusted.n, 0) AS act_filas, desde, hasta, trusted.total::DOUBLE AS act_spend,
    coalesce(regional.n, 0) AS filas, coalesce(leftovers, 0) AS sobrantes, regional.total::DOUBLE AS cruda_spend,
    ratio AS orig_sobre_cop,
    regional.n IS NOT NULL AND regional.total IS NULL AS vacio,
    (ratio BETWEEN 0.995 AND 1.005) IS TRUE AS moneda_mal,
    (abs(regional.total - trusted.total) <= 0.005 * abs(trusted.total)) IS TRUE AS aceptado
FROM trusted
FULL JOIN regional ON trusted.plataforma IS NOT DISTINCT FROM regional.plataforma AND trusted.mes = regional.mes
