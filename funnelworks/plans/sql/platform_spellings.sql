SELECT DISTINCT raw, coalesce(spelling, nullif(raw, ''), 'Sin plataforma') AS spelled
FROM (SELECT plataforma AS raw FROM ad_spend UNION SELECT mkt_platform FROM campaign_dict UNION SELECT NULL)
LEFT JOIN unnest(['Google', 'Facebook', 'Bing', 'TikTok', 'ChatBot']) AS known (spelling)
    ON lower(spelling) = lower(raw)
