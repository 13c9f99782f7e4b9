WITH labelled AS (
    SELECT
        fecha, plataforma, spend, clics, impresiones,
        coalesce(nullif(campana_original, ''), nullif(campana, ''), '(sin campaña)') AS campana,
        CASE
            WHEN contains(lower(campana_original), 'reinteresados') THEN 'Marketing Loop'
            WHEN mkt_channel_big = 'WEB' THEN 'WEB Paid'
            WHEN mkt_channel_big = 'Estudio Inmueble' THEN 'Valuador Paid'
            WHEN mkt_channel_big IN ('Brand', 'Lead Forms', 'Propiedades') THEN mkt_channel_big
            WHEN canal_adquisicion = 'Valuador' THEN 'Valuador Paid'
            WHEN canal_adquisicion = 'Lead Form' THEN 'Lead Forms'
            WHEN canal_adquisicion = 'Web' THEN 'WEB Paid'
            WHEN regexp_matches(campana_original, 'valuador|vld|(^|[_-])vl([_-]|$)', 'i') THEN 'Valuador Paid'
            WHEN regexp_matches(campana_original, 'lead ?ads|lead ?form|lfr', 'i') THEN 'Lead Forms'
            WHEN regexp_matches(campana_original, 'sitio|_sem_|performance_max|conversion|youtube|^cv-', 'i')
                THEN 'WEB Paid'
            ELSE 'Otros'
        END AS segmento,
        coalesce(mkt_channel_medium, 'Sin sub-fuente') AS sub_canal
    FROM ad_spend
    LEFT JOIN spend_dictionary USING (campana_original)
)
SELECT
    fecha, plataforma, campana, segmento, sub_canal,
    sum(coalesce(spend, 0)) AS spend,
    sum(coalesce(clics, 0)) AS clics,
    sum(coalesce(impresiones, 0)) AS impresiones
FROM labelled
GROUP BY ALL
