-- The channel alerts of every run day.
SELECT DISTINCT
    dia, canal, all_leads::BIGINT AS leads, all_base_leads::BIGINT AS leads_base,
    recent_rate AS pct, base_rate AS pct_base, recent_rate - base_rate AS subida
FROM (
    SELECT *, 100 * all_missing / all_leads AS recent_rate, 100 * all_base_missing / all_base_leads AS base_rate
    FROM ad_run_days
    WHERE all_leads >= 50 AND all_base_leads > 0
)
WHERE round(recent_rate - base_rate, 11) >= 5
