-- The row kept for each dated lead of the sources that the plan counts.
SELECT DISTINCT ON (nid) *
FROM attributed_lead_rows
WHERE nid IS NOT NULL AND fecha_creacion IS NOT NULL AND fuente_id IN (3, 7, 35, 39, 46, 47)
ORDER BY
    nid, fecha_creacion, fuente_id, campana_mercadeo, utm_source, correo, telefono, zona_activa,
    fecha_primer_calificacion, fecha_a_pricing, fecha_primer_asignacion, fecha_cita_agendada, fecha_cierre
