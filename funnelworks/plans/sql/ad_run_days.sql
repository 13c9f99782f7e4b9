-- Every ad's two windows on every run day, beside the totals of its channel.
WITH seen AS (
    SELECT dia::DATE AS dia, history.*, dia::DATE - fecha <= 7 AS recent
    FROM generate_series(DATE '2026-08-01', DATE '2026-12-28', INTERVAL 1 DAY) AS runs (dia)
    JOIN missing_price_history AS history ON fecha BETWEEN dia::DATE - 28 AND dia::DATE - 1
    WHERE fuente = 'Web'
),
main_campaigns AS (
    SELECT DISTINCT ON (dia, canal, anuncio) dia, canal, anuncio, campana
    FROM seen
    WHERE recent
    GROUP BY dia, canal, anuncio, campana
    ORDER BY sum(total_leads) DESC, campana
),
ads AS (
    SELECT
        dia, canal, anuncio,
        coalesce(sum(total_leads) FILTER (recent), 0)::BIGINT AS leads,
        coalesce(sum(leads_without_price) FILTER (recent), 0)::BIGINT AS sin_precio,
        coalesce(sum(total_leads) FILTER (NOT recent), 0)::BIGINT AS leads_base,
        coalesce(sum(leads_without_price) FILTER (NOT recent), 0)::BIGINT AS sin_precio_base
    FROM seen
    GROUP BY ALL
)
SELECT
    *,
    sum(leads) OVER channel AS all_leads,
    sum(sin_precio) OVER channel AS all_missing,
    sum(leads_base) OVER channel AS all_base_leads,
    sum(sin_precio_base) OVER channel AS all_base_missing,
    100 * sin_precio / nullif(leads, 0) AS pct,
    100 * sin_precio_base / nullif(leads_base, 0) AS pct_base,
    coalesce(100 * leads / nullif(all_leads, 0), 0) AS share,
    coalesce(100 * leads_base / nullif(all_base_leads, 0), 0) AS share_base,
    coalesce(100 * sin_precio / nullif(all_missing, 0), 0) AS aporte
FROM ads
LEFT JOIN main_campaigns USING (dia, canal, anuncio)
WINDOW channel AS (PARTITION BY dia, canal)
