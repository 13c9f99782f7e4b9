WITH sides AS (
    SELECT
        unnest(['lead', 'spend']) AS lado,
        unnest([campana_mercadeo_original, mkt_campaign_name]) AS clave,
        nullif(COLUMNS('^mkt_'), '')
    FROM campaign_dict
)
SELECT
    lado, clave,
    min(sides.mkt_campaign_name) AS mkt_campaign_name,
    min(sides.mkt_channel_big) AS mkt_channel_big,
    min(sides.mkt_channel_medium) AS mkt_channel_medium,
    min(sides.mkt_platform) AS mkt_platform,
    min(sides.mkt_media) AS mkt_media,
    count(*) AS filas,
    greatest(
        count(DISTINCT sides.mkt_campaign_name), count(DISTINCT sides.mkt_channel_big),
        count(DISTINCT sides.mkt_channel_medium), count(DISTINCT sides.mkt_platform),
        count(DISTINCT sides.mkt_media)
    ) > 1 AS conflicto
FROM sides
WHERE clave <> ''
GROUP BY lado, clave
