SELECT
    *,
    (SELECT count(DISTINCT nid) FROM leads WHERE campana_mercadeo = named.campana) AS leads,
    (SELECT coalesce(sum(spend), 0) FROM ad_spend WHERE campana_original = named.campana) AS spend
FROM campaign_names AS named
