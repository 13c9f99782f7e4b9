WITH channels AS (
    SELECT
        canal, sum(ads.total_leads)::BIGINT AS total_leads,
        round((100 * sum(leads_without_price) / sum(ads.total_leads))::DECIMAL(38, 10), 2)::DOUBLE AS pct
    FROM missing_price_by_ad AS ads
    GROUP BY canal
    HAVING sum(ads.total_leads) > 0
)
(SELECT 'mejor' AS rol, * FROM channels ORDER BY pct, canal LIMIT 1)
UNION ALL
(SELECT 'peor', * FROM channels WHERE pct > 30 ORDER BY pct DESC, canal LIMIT 1)
