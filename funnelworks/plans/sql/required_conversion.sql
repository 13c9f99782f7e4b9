WITH channels AS (
    SELECT
        canal, unnest([51, 71]) AS objetivo,
        coalesce(spend, 0)::DOUBLE AS spend, coalesce(clics, 0) AS clics, calificados
    FROM benchmark_spend
    JOIN (
        SELECT canal, count(DISTINCT nid) FILTER (fecha_a_pricing IS NOT NULL) AS calificados
        FROM benchmark_leads
        GROUP BY canal
    ) USING (canal)
)
SELECT
    *,
    spend / nullif(clics, 0) AS cpc,
    100 * calificados / nullif(clics, 0) AS observado,
    100 * cpc / objetivo AS requerido,
    round(observado - requerido, 10) > 0 AS cumple
FROM channels
