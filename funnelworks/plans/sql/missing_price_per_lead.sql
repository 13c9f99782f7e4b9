SELECT
    fecha, canal, fuente, campana, anuncio,
    count(DISTINCT nid) AS total_leads,
    count(DISTINCT nid) FILTER (ask_price IS NOT NULL) AS leads_with_price,
    total_leads - leads_with_price AS leads_without_price,
    round((100 * leads_without_price / nullif(total_leads, 0))::DECIMAL(38, 10), 2)::DOUBLE AS pct_without_price
FROM monitored_lead_deals
WHERE fecha >= '2026-09-29'
GROUP BY fecha, canal, fuente, campana, anuncio
