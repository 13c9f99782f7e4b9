WITH names AS (
    SELECT campana_original AS name FROM ad_spend
    UNION
    SELECT campana_original FROM manual_loads
    UNION
    SELECT campana FROM parse_insight_records
),
traced AS (
    SELECT
        name,
        EXISTS (FROM manual_loads WHERE campana_original = name) AS en_manual,
        EXISTS (FROM parse_insight_records WHERE campana = name) AS en_api,
        (SELECT count(*) FROM ad_spend WHERE campana_original = name) AS filas_gasto,
        (SELECT coalesce(sum(spend), 0) FROM ad_spend WHERE campana_original = name) AS spend,
        (SELECT count(*) FROM load_campaign_dictionary WHERE lado = 'lead' AND mkt_campaign_name = name) AS etiquetas,
        (SELECT count(*) FROM lead_sources WHERE campana = name) AS leads,
        EXISTS (FROM campaign_dict WHERE mkt_campaign_name = name) AS listed,
        EXISTS (FROM ad_spend WHERE campana_original = name AND plataforma IN ('Google', 'Facebook', 'Bing')) AS shown,
        (
            SELECT min(clave) FROM load_campaign_dictionary
            WHERE lado = 'spend' AND lower(trim(clave, ' ')) = lower(trim(name, ' '))
        ) AS nearest
    FROM names
    WHERE name <> ''
)
SELECT
    name AS campana, en_manual, en_api, filas_gasto, spend, etiquetas, leads,
    CASE
        WHEN filas_gasto = 0 THEN 'sin gasto'
        WHEN NOT listed THEN 'sin diccionario'
        WHEN etiquetas = 0 THEN 'sin etiqueta'
        WHEN leads = 0 THEN 'sin leads'
        WHEN NOT shown THEN 'plataforma filtrada'
        ELSE 'ok'
    END AS estado,
    if(listed, NULL, nearest) AS sugerencia
FROM traced
