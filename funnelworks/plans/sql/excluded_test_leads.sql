SELECT
    nid,
    CASE
        WHEN nid IN (500000000001, 500000000002) THEN 'lista'
        WHEN contains(lower(correo), '@prueba') THEN 'correo'
        WHEN lower(utm_source) = 'chatbot.example' THEN 'organico'
    END AS motivo,
    count(*) AS filas,
    min(fecha_creacion)::DATE AS primer_dia
FROM leads
WHERE nid IS NOT NULL AND motivo IS NOT NULL
GROUP BY ALL
