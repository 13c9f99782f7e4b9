SELECT
    pais, fecha, plataforma, campana_original,
    sum(if(leftover, 0, raw.spend)) AS spend,
    sum(if(leftover, raw.spend, 0)) AS spend_duplicado,
    if(plataforma = 'Facebook', sum(clics), max(clics)) AS clics,
    if(plataforma = 'Facebook', sum(impresiones), max(impresiones)) AS impresiones,
    count(*) AS filas,
    count(fuente) AS filas_repartidas
FROM marked_regional_rows AS raw
GROUP BY pais, fecha, plataforma, campana_original
