SELECT
    coalesce(spelling, mkt_platform) AS plataforma,
    count(*) AS filas,
    count(*) FILTER (lower(utm_source) = lower(mkt_platform)) AS coincide,
    count(*) FILTER (lower(utm_source) NOT IN ('', lower(mkt_platform))) AS distinto,
    filas - coincide - distinto AS sin_referente,
    100 * coincide / filas AS pct_coincide
FROM attributed_lead_rows
LEFT JOIN unnest(['Google', 'Facebook', 'Bing', 'TikTok', 'ChatBot']) AS known (spelling)
    ON lower(spelling) = lower(mkt_platform)
WHERE mkt_platform IS NOT NULL
GROUP BY plataforma
