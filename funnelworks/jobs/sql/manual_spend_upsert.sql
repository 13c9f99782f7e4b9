SELECT DISTINCT ON (fecha, campana_original)
    fecha, campana_original, 'Chatbot' AS plataforma, campana_original AS campana, spend, clics, impresiones,
    'Paid' AS medio, 'WEB Paid' AS canal_adquisicion, 'Conversiones' AS objetivo_campana, cargado_en, cargado_por
FROM judged_manual_loads
WHERE motivo IS NULL
ORDER BY cargado_en DESC
