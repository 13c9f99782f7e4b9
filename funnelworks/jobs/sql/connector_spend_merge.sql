WITH updates AS (
    SELECT
        fecha, 'Chatbot' AS plataforma, campana AS campana_original, campana,
        spend_mxn / tasa AS spend, clics, impresiones,
        'Performance', 'Otro', 'Otro', 'Venta', 'Paid', 'Web', 'Chatbot_conversions'
    FROM newest_readings
    JOIN monthly_fx_rates ON mes = strftime(fecha, '%Y-%m')
    WHERE campana IS NOT NULL AND fecha >= '2026-09-09' AND tasa > 0
)
SELECT * FROM ad_spend ANTI JOIN updates USING (fecha, plataforma, campana_original)
UNION ALL
SELECT * FROM updates
