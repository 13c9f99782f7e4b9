SELECT
    strftime(dates.day, '%Y-%m') AS mes,
    round(avg(rates.number)::DECIMAL(38, 10), 4)::DOUBLE AS tasa,
    count(*) AS dias
FROM workbook_cells AS dates
JOIN workbook_cells AS rates USING (hoja, fila)
WHERE hoja = 'TRM' AND fila >= 2
    AND dates.columna = 4 AND dates.day IS NOT NULL
    AND rates.columna = 5 AND rates.number <> 0
GROUP BY mes
