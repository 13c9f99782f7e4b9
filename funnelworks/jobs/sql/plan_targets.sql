WITH headings AS (
    SELECT
        hoja, fila,
        MAP {'Anuales': 'anual', 'Trimestrales': 'trimestral', 'Mensuales': 'mensual', 'Semanales': 'semanal'}[text]
            AS tipo
    FROM workbook_cells
    WHERE columna = 1 AND fila >= 3 AND text <> '' AND number IS NULL
),
periods AS (
    SELECT hoja, fila, max(day) FILTER (columna = 3) AS desde, max(day) FILTER (columna = 5) AS hasta
    FROM workbook_cells
    ANTI JOIN headings USING (hoja, fila)
    GROUP BY ALL
),
segments AS (
    SELECT hoja, columna, top.text AS segmento
    FROM workbook_cells AS top
    JOIN workbook_cells AS below USING (hoja, columna)
    WHERE top.fila = 1 AND top.text <> '' AND below.fila = 2 AND below.text = 'Meta'
)
SELECT
    tipo, desde, hasta, segmento,
    floor(arg_max(number, (fila, columna)) FILTER (hoja = 'MX Fuentes') + 0.5)::BIGINT AS meta_asignados,
    floor(1000 * arg_max(number, (fila, columna)) FILTER (hoja = 'MX Inversion') + 0.5)::BIGINT AS meta_inversion_mxn
FROM periods
ASOF JOIN headings USING (hoja, fila)
JOIN workbook_cells USING (hoja, fila)
JOIN segments USING (hoja, columna)
WHERE hoja IN ('MX Fuentes', 'MX Inversion') AND number <> 0
    AND tipo IS NOT NULL AND desde IS NOT NULL AND hasta IS NOT NULL
GROUP BY ALL
