-- The workbook's cells, trimmed and read as a number and as a date where they are one.
SELECT
    hoja, fila, columna,
    regexp_replace(coalesce(valor, ''), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS text,
    try_cast(regexp_extract(text, '^[-+.\deE]+$') AS DECIMAL(38, 12)) AS number,
    try_cast(regexp_extract(text, '^\d{4}-\d\d-\d\d$') AS DATE) AS day
FROM plan_grid
