-- The missing-price extract without a first day.
SELECT
    fecha, canal, fuente, campana, anuncio,
    count(DISTINCT nid) AS total_leads,
    count(ask_price) AS leads_with_price,
    count(*) - count(ask_price) AS leads_without_price,
    round((100 * leads_without_price / nullif(total_leads, 0))::DECIMAL(38, 10), 2)::DOUBLE AS pct_without_price
FROM monitored_lead_deals
GROUP BY fecha, canal, fuente, campana, anuncio
