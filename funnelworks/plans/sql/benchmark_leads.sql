-- The website lead rows that the benchmark compares, with their channel.
SELECT canal, nid, fecha_a_pricing
FROM leads
JOIN campaign_names ON campana = campana_mercadeo
WHERE fecha_creacion::DATE BETWEEN '2026-01-01' AND '2026-08-31'
    AND fuente_id = 3 AND canal <> 'Otros' AND NOT es_marca
