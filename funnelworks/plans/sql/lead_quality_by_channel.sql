WITH counts AS (
    SELECT
        strftime(fecha_creacion, '%Y-%m') AS mes,
        coalesce(named.canal, 'Otros') AS canal,
        count(*) AS leads,
        count(*) FILTER (zona_activa = 0) AS fuera_zona,
        count(*) FILTER (nid IN (SELECT nid FROM repeat_leads)) AS repetidos,
        count(*) FILTER (nid IN (SELECT nid FROM deals WHERE ask_price IS NOT NULL)) AS con_precio,
        count(fecha_a_pricing) AS calificados
    FROM dedupe_leads
    LEFT JOIN campaign_names AS named ON campana = campana_mercadeo
    WHERE fecha_creacion IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    100 * fuera_zona / leads AS pct_fuera_zona,
    100 * repetidos / leads AS pct_repetidos,
    100 * con_precio / leads AS pct_con_precio
FROM counts
