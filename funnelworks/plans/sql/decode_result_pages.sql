WITH cells AS (
    SELECT
        page_id,
        page ->> '$.schema.fields[*].name' AS names,
        generate_subscripts(page -> '$.rows[*]', 1)::INT AS posicion,
        unnest(page -> '$.rows[*]') ->> '$.f[*].v' AS v
    FROM readable_pages
    WHERE endpoint = 'query_result'
),
texts AS (
    SELECT
        page_id, posicion,
        v[list_position(names, 'date')] AS fecha,
        v[list_position(names, 'plataforma')] AS plataforma,
        v[list_position(names, 'campana_original')] AS campana_original,
        v[list_position(names, 'spend')] AS spend,
        v[list_position(names, 'clicks')] AS clics,
        v[list_position(names, 'impressions')] AS impresiones
    FROM cells
)
SELECT
    page_id, posicion, try_cast(regexp_extract(fecha, '^\d{4}-\d\d-\d\d$') AS DATE) AS fecha,
    plataforma, campana_original,
    list_filter(
        [try_cast(regexp_extract(COLUMNS(['spend', 'clics', 'impresiones']), '^[-+.\deE\s]+$') AS DOUBLE)],
        lambda number: isfinite(number)
    )[1]
FROM texts
