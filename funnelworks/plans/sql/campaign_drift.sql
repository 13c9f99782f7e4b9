WITH sides AS (
    SELECT 'trusted' AS side, fecha, plataforma, campana_original, spend FROM ad_spend
    UNION ALL
    SELECT 'repaired', fecha, plataforma, campana_original, spend FROM repair_allocated_spend WHERE pais = 'Mexico'
),
gaps AS (
    SELECT
        plataforma, campana_original AS campana, strftime(fecha, '%m') AS mes,
        coalesce(sum(spend::DECIMAL(30, 9)) FILTER (side = 'trusted'), 0) AS trusted,
        coalesce(sum(spend::DECIMAL(30, 9)) FILTER (side = 'repaired'), 0) AS repaired,
        repaired - trusted AS gap
    FROM sides
    WHERE fecha BETWEEN '2026-01-01' AND '2026-09-22' AND plataforma IN ('Google', 'Bing', 'TikTok')
    GROUP BY plataforma, campana, mes, CASE WHEN campana_original IS NULL THEN side END
)
SELECT
    plataforma, campana, sum(trusted)::DOUBLE AS total_actual, sum(repaired)::DOUBLE AS total_corregido,
    sum(gap)::DOUBLE AS dif,
    string_agg(mes || ':' || round(gap)::BIGINT, ' ' ORDER BY mes, gap) FILTER (abs(gap) >= 20) AS meses
FROM gaps
GROUP BY ALL
HAVING abs(sum(gap)) >= 50
