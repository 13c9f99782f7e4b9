WITH texts AS (
    SELECT
        export_id, linea, campana,
        cells[list_position(header, 'fecha')] AS day,
        cells[list_position(header, 'spend_mxn')] AS spend_mxn,
        cells[list_position(header, 'tipo_cambio')] AS tipo_cambio,
        cells[list_position(header, 'clicks')] AS clics,
        cells[list_position(header, 'impressions')] AS impresiones
    FROM sheet_lines
    WHERE linea > 1 AND list_has_all(header, ['fecha', 'spend_mxn', 'tipo_cambio'])
)
SELECT
    export_id, linea, campana,
    try_strptime(regexp_extract(day, '^(\d{4}-\d\d-\d\d|\d\d?/\d\d?/\d{4})$'), ['%Y-%m-%d', '%d/%m/%Y'])::DATE AS fecha,
    try_cast(
        translate(
            regexp_replace(
                regexp_extract(COLUMNS(['spend_mxn', 'tipo_cambio']), '^-?\d+([.,]\d+)*$'), '[.,](\d+)$', '#\1'
            ),
            '#.,', '.'
        ) AS DOUBLE
    ),
    coalesce(try_cast(regexp_extract(COLUMNS(['clics', 'impresiones']), '^-?\d+$') AS BIGINT), 0)
FROM texts
WHERE fecha IS NOT NULL
