SELECT
    nid,
    CASE
        WHEN EXISTS (
            FROM deals
            WHERE deals.nid = lead.nid AND country = 'México' AND contains(utm_campaign, 'reinteresados')
        ) THEN 'Marketing Loop'
        WHEN canal_big IN ('Brand', 'Propiedades') THEN canal_big
        WHEN es_paid THEN paid
        ELSE unpaid
    END AS segmento,
    sub AS sub_canal, plataforma, campana,
    CASE WHEN es_paid OR fid = 47 OR canal_big = 'Brand' THEN 'Paid' ELSE 'Orgánico' END AS medio
FROM lead_sources AS lead
JOIN (
    VALUES
        (3, 'WEB Paid', 'WEB Direct'), (7, 'Valuador Paid', 'Valuador Direct'),
        (35, 'Comercial', 'Comercial'), (39, 'Brokers', 'Brokers'),
        (46, 'Propiedades', 'Propiedades'), (47, 'Lead Forms', 'Lead Forms')
) AS segments (fid, paid, unpaid) USING (fid)
