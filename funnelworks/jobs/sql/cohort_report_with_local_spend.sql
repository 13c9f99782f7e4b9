SELECT * FROM paid_media_cohort
UNION ALL
SELECT
    'sheet', fecha, 3, 'Chatbot', campana, 'WEB Paid', impresiones, clics,
    floor((spend_mxn / tipo_cambio)::DECIMAL(30, 10) * 100 + 0.5) / 100, 0, 0, 0, 0, 0
FROM read_spend_sheets
SEMI JOIN first_valid_export USING (export_id)
WHERE spend_mxn IS NOT NULL AND tipo_cambio > 0
