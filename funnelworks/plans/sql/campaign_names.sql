-- Every campaign name in use, with its channel under the current and the older naming rule.
SELECT
    campana,
    CASE
        WHEN regexp_matches(lower(campana), '^fb_|-mta-') THEN 'Meta'
        WHEN regexp_matches(lower(campana), 'tiktok|-tka-') THEN 'TikTok'
        WHEN regexp_matches(lower(campana), 'gdg') THEN 'Google Demand Gen'
        WHEN regexp_matches(lower(campana), 'performance_max|gpm') THEN 'Google P Max'
        WHEN regexp_matches(lower(campana), 'gsr|sem|-gga-|^bing_') THEN 'Google Search'
        ELSE 'Otros'
    END AS canal,
    contains(lower(campana), 'brand') AS es_marca,
    CASE
        WHEN regexp_matches(campana, '^FB.', 's') THEN 'Meta'
        WHEN contains(campana, 'gdg') THEN 'Google Demand Gen'
        WHEN contains(campana, 'performance_max') THEN 'Google P Max'
        WHEN regexp_matches(campana, 'sem|^bing.', 's') THEN 'Google Search'
        ELSE 'Otros'
    END AS canal_anterior
FROM (SELECT campana_mercadeo AS campana FROM leads UNION SELECT campana_original FROM ad_spend)
WHERE campana IS NOT NULL
