-- Every lead row with its dictionary labels, reassigned source and sub-source.
SELECT
    *,
    coalesce(campana_mercadeo, '') NOT IN ('', 'xxxxx') AS tagged,
    CASE
        WHEN tagged AND mkt_channel_big = 'WEB' THEN 3
        WHEN tagged AND mkt_channel_big = 'Estudio Inmueble' THEN 7
        WHEN tagged AND mkt_channel_big = 'Lead Forms' THEN 47
        ELSE fuente_id
    END AS fid,
    CASE
        WHEN tagged THEN coalesce(mkt_channel_medium, campana_mercadeo)
        WHEN fuente_id = 3 THEN 'WEB Direct'
        WHEN fuente_id = 7 THEN 'Estudio Inmueble Direct'
        WHEN fuente_id = 47 THEN 'Lead Forms Paid'
        ELSE 'Otros'
    END AS sub
FROM leads
LEFT JOIN lead_dictionary USING (campana_mercadeo)
