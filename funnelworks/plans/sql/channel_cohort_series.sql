SELECT
    fecha, count(DISTINCT nid) AS registros, count(fecha_primer_calificacion) AS calificados,
    count(DISTINCT assigned_nid) AS asignados, count(fecha_cita_agendada) AS citas,
    count(DISTINCT closed_nid) AS cierres
FROM channel_days
LEFT JOIN channel_lead_pairs USING (fecha)
GROUP BY fecha
