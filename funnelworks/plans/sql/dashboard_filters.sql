-- The hundred settings of the dashboard's period, source and platform filters.
WITH windows (ventana, since) AS (
    VALUES
        ('7d', DATE '2026-12-21'), ('30d', DATE '2026-11-28'), ('90d', DATE '2026-09-29'),
        ('ytd', DATE '2026-01-01'), ('todo', DATE '-infinity')
),
sources AS (
    SELECT *, unnest(['WEB', 'EI', 'LF', 'Otros', 'Todas']) AS fuente, unnest([3, 7, 47, 0, NULL]) AS code
    FROM windows
)
SELECT *, unnest(['Google', 'Facebook', 'Bing', 'Todas']) AS plataforma FROM sources
