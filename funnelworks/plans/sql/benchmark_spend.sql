-- Spend and clicks of the web campaigns that the benchmark compares, per channel.
SELECT canal, sum(spend::DECIMAL(38, 9)) AS spend, sum(clics) AS clics
FROM ad_spend
JOIN campaign_names AS named ON named.campana = campana_original
WHERE fecha BETWEEN '2026-01-01' AND '2026-08-31'
    AND canal <> 'Otros' AND NOT es_marca
    AND NOT regexp_matches(lower(campana_original), 'leadads|leadform|-lfr-|messenger')
GROUP BY canal
