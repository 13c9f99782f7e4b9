-- The dictionary entry of each lead tag.
SELECT
    campana_mercadeo_original AS campana_mercadeo,
    min(nullif(mkt_campaign_name, '')) AS mkt_campaign_name,
    min(nullif(mkt_channel_big, '')) AS mkt_channel_big,
    min(nullif(mkt_channel_medium, '')) AS mkt_channel_medium,
    min(nullif(mkt_platform, '')) AS mkt_platform,
    min(nullif(mkt_media, '')) AS mkt_media
FROM campaign_dict
WHERE campana_mercadeo_original <> ''
GROUP BY 1
