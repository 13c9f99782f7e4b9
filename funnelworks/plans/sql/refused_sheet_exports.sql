SELECT
    export_id, spend_sheets.campana, fetched_at, prioridad,
    CASE
        WHEN coalesce(body, '') = '' THEN 'sin cuerpo'
        WHEN header IS NULL THEN 'pagina web'
        ELSE 'falta columna'
    END AS motivo
FROM spend_sheets
LEFT JOIN (SELECT export_id, header FROM sheet_lines WHERE linea = 1) USING (export_id)
WHERE list_has_all(header, ['fecha', 'spend_mxn', 'tipo_cambio']) IS NOT TRUE
