WITH stages AS (
    SELECT
        unnest([1, 2, 3, 4, 5]) AS stage,
        unnest([fecha_creacion, fecha_a_pricing, asignado, fecha_cita_agendada, cierre])::DATE AS fecha
    FROM leads
    JOIN official_days USING (nid)
    WHERE contains(lower(campana_mercadeo), 'chatbot')
        AND nid NOT IN (500000000001, 500000000002)
        AND contains(lower(correo), '@prueba') IS NOT TRUE
        AND lower(utm_source) IS DISTINCT FROM 'chatbot.example'
)
SELECT
    fecha,
    count(*) FILTER (stage = 1) AS registros,
    count(*) FILTER (stage = 2) AS calificados,
    count(*) FILTER (stage = 3) AS asignados,
    count(*) FILTER (stage = 4) AS citas,
    count(*) FILTER (stage = 5) AS cierres
FROM channel_days
LEFT JOIN stages USING (fecha)
GROUP BY fecha
