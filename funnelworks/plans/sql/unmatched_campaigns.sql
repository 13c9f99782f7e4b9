SELECT
    'lead' AS lado, campana_mercadeo AS campana, count(*) AS filas,
    min(fecha_creacion)::DATE AS desde, max(fecha_creacion)::DATE AS hasta, NULL::DOUBLE AS spend,
    campana_mercadeo IN (SELECT campana_original FROM spend_dictionary) AS en_otra_llave
FROM leads
ANTI JOIN lead_dictionary USING (campana_mercadeo)
WHERE campana_mercadeo NOT IN ('', 'xxxxx')
GROUP BY campana_mercadeo
UNION ALL
SELECT
    'spend', campana_original, count(*), min(fecha), max(fecha), sum(coalesce(spend, 0)),
    campana_original IN (SELECT campana_mercadeo FROM lead_dictionary)
FROM ad_spend
ANTI JOIN spend_dictionary USING (campana_original)
WHERE campana_original <> ''
GROUP BY campana_original
