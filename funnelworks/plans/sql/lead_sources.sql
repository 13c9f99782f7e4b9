SELECT
    nid, fecha_creacion, fuente_id, fid, sub,
    mkt_channel_big AS canal_big,
    mkt_platform AS plataforma,
    coalesce(mkt_campaign_name, '(sin campaña)') AS campana,
    (mkt_media = 'Paid' OR ends_with(mkt_channel_medium, ' Paid')) IS TRUE AS es_paid
FROM reported_lead_rows
