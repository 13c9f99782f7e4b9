-- Every monitored lead row paired with every one of its deals.
SELECT
    fecha_creacion::DATE AS fecha,
    canal_anterior AS canal,
    CASE WHEN regexp_matches(campana, '^FB.+LeadAds', 's') THEN 'LeadForm' ELSE 'Web' END AS fuente,
    campana,
    coalesce(nullif(regexp_replace(utm_content, '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g'), ''), '(sin anuncio)')
        AS anuncio,
    nid, ask_price
FROM leads
JOIN campaign_names ON campana = campana_mercadeo
LEFT JOIN deals USING (nid)
WHERE canal_anterior <> 'Otros' AND NOT contains(lower(campana), 'valuador')
