-- The dictionary entry of each campaign name used by the ad platforms.
SELECT
    mkt_campaign_name AS campana_original,
    min(nullif(mkt_channel_big, '')) AS mkt_channel_big,
    min(nullif(mkt_channel_medium, '')) AS mkt_channel_medium
FROM campaign_dict
WHERE mkt_campaign_name <> ''
GROUP BY 1
