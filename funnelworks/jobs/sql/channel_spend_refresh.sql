WITH rates AS (
    SELECT fecha, arg_max(tipo_cambio, linea) AS tipo_cambio
    FROM read_spend_sheets
    SEMI JOIN first_valid_export USING (export_id)
    WHERE campana = 'Chatbot_Captacion_Pais' AND tipo_cambio IS NOT NULL
    GROUP BY fecha
)
SELECT
    fecha, round(sum(spend_mxn::DECIMAL(38, 9)), 2)::DOUBLE AS spend_mxn, sum(clics) AS clics,
    sum(impresiones) AS impresiones, 0::BIGINT AS conversiones_plataforma, tipo_cambio
FROM newest_readings
LEFT JOIN rates USING (fecha)
WHERE campana IS NULL OR campana = 'Chatbot_Captacion_Pais'
GROUP BY ALL
