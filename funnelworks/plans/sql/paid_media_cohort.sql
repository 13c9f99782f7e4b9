SELECT
    'spend' AS tipo, fecha AS d,
    CASE mkt_channel_big WHEN 'WEB' THEN 3 WHEN 'Estudio Inmueble' THEN 7 WHEN 'Lead Forms' THEN 47 ELSE 0 END AS fid,
    plataforma AS pl,
    coalesce(nullif(campana_original, ''), nullif(campana, ''), '(sin campaña)') AS cmp,
    coalesce(mkt_channel_medium, '(sin sub-fuente)') AS sub,
    round(sum(coalesce(impresiones, 0)::DECIMAL(38, 9)))::BIGINT AS imp,
    round(sum(coalesce(clics, 0)::DECIMAL(38, 9)))::BIGINT AS clk,
    round(sum(coalesce(spend, 0)::DECIMAL(38, 9)), 2)::DOUBLE AS spend,
    0 AS cre, 0 AS cal, 0 AS asg, 0 AS cit, 0 AS cie
FROM ad_spend
LEFT JOIN spend_dictionary USING (campana_original)
WHERE fecha BETWEEN '2025-01-01' AND '2026-12-27' AND plataforma IN ('Google', 'Facebook', 'Bing')
GROUP BY ALL
UNION ALL
SELECT
    'lead', fecha_creacion::DATE AS d,
    CASE WHEN tagged AND mkt_channel_big IN ('Brand', 'Propiedades') THEN 0 ELSE fid END,
    mkt_platform, mkt_campaign_name, sub, 0, 0, 0,
    count(DISTINCT nid), count(fecha_primer_calificacion), count(fecha_primer_asignacion),
    count(fecha_cita_agendada), count(fecha_cierre)
FROM attributed_lead_rows
WHERE d BETWEEN '2025-01-01' AND '2026-12-27' AND nid IS NOT NULL AND fuente_id IN (3, 7, 47)
GROUP BY ALL
