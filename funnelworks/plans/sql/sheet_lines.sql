-- Every line of every sheet download, cut into trimmed cells, beside the download's header.
WITH lines AS (
    SELECT
        export_id, campana,
        generate_subscripts(string_split(body, chr(10)), 1)::INT AS linea,
        unnest(string_split(ltrim(body, chr(65279)), chr(10))) AS line
    FROM spend_sheets
    WHERE NOT regexp_matches(body, '^\x{feff}?\s*<')
),
cut AS (
    SELECT
        *,
        [
            trim(regexp_replace(cell, '^\s*"(.*)"\s*$', '\1'), ' ' || chr(9) || chr(13) || chr(160))
            FOR cell IN regexp_extract_all(line || ',', '(\s*"(?:[^"]|"")*"\s*|[^,]*),', 1)
        ] AS cells
    FROM lines
)
SELECT cut.*, [lower(cell) FOR cell IN top.cells] AS header
FROM cut
JOIN cut AS top ON top.export_id = cut.export_id AND top.linea = 1
