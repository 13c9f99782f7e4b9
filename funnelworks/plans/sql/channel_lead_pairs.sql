-- The single channel's lead rows, each paired with every one of its assignment rows.
SELECT
    lead.*,
    fecha_creacion::DATE AS fecha,
    assignments.nid AS assigned_nid,
    CASE WHEN lead.nid IN (SELECT nid FROM stage_log WHERE valor = 'Cierre - Comprado') THEN lead.nid END AS closed_nid
FROM attributed_lead_rows AS lead
LEFT JOIN assignments ON assignments.nid = lead.nid
WHERE contains(lower(campana_mercadeo), 'chatbot')
