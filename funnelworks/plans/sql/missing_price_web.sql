SELECT
    fecha_creacion::DATE AS fecha, canal, 'Web' AS fuente,
    count(DISTINCT nid) AS total_leads,
    count(ask_price) AS leads_with_price,
    count(*) - count(ask_price) AS leads_without_price,
    round((100 * leads_without_price / nullif(total_leads, 0))::DECIMAL(38, 10), 2)::DOUBLE AS pct_without_price,
    count(fecha_primer_asignacion) FILTER (ask_price IS NULL) AS sin_precio_asignados,
    count(fecha_primer_asignacion) FILTER (ask_price IS NOT NULL) AS con_precio_asignados,
    count(fecha_primer_calificacion) AS calificados,
    round((100 * calificados / nullif(total_leads, 0))::DECIMAL(38, 10), 2)::DOUBLE AS pct_calificado
FROM leads
JOIN campaign_names ON campana = campana_mercadeo
LEFT JOIN deals USING (nid)
WHERE fecha BETWEEN '2026-09-29' AND '2026-12-27' AND fuente_id = 3 AND canal <> 'Otros'
    AND NOT regexp_matches(lower(campana), 'valuador|-org-|organic|reinteresados')
GROUP BY fecha, canal
