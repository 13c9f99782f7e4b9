SELECT
    count(*) AS canales,
    round((sum(spend) / nullif(sum(calificados), 0))::DECIMAL(38, 10), 2)::DOUBLE AS cpql_mezcla,
    round(max(cpql)::DECIMAL(38, 10), 2)::DOUBLE AS cpql_maximo,
    first(canal ORDER BY cpql DESC, canal) FILTER (cpql IS NOT NULL) AS canal_maximo
FROM (SELECT DISTINCT ON (canal) *, spend / nullif(calificados, 0) AS cpql FROM required_conversion)
