SELECT nid, etapa, fecha, fuente_id, (fecha - origin)::INT AS dias_desde_creacion
FROM (SELECT *, creado AS origin FROM lead_milestones)
UNPIVOT (fecha FOR etapa IN (creado, calificado, asignado, cita, cierre))
