SELECT
    nid, fuente_id,
    fecha_creacion::DATE AS creado,
    fecha_primer_calificacion::DATE AS primera_calificacion,
    fecha_a_pricing::DATE AS calificado,
    least(calificado, primera_calificacion) AS calificado_amplio,
    CASE WHEN calificado IS NULL THEN primera_calificacion END AS solo_amplio,
    asignado,
    fecha_cita_agendada::DATE AS cita,
    cierre
FROM dedupe_leads
JOIN official_days USING (nid)
