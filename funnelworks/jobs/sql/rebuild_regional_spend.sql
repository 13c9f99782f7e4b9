WITH topped AS (
    SELECT *, max(clics) OVER whole_day AS top_clicks, max(impresiones) OVER whole_day AS top_impressions
    FROM marked_regional_rows
    WINDOW whole_day AS (PARTITION BY pais, fecha, plataforma, campana_original)
),
areas AS (
    SELECT
        pais, fecha, plataforma, campana_original, area_metropolitana, mes, top_clicks, top_impressions,
        sum(coalesce(valor_original, 0)::DECIMAL(30, 12)) AS dollars,
        sum(clics) AS own_clicks, sum(impresiones) AS own_impressions
    FROM topped
    WHERE NOT leftover
    GROUP BY ALL
),
shares AS (
    SELECT
        *,
        if(sum(dollars) OVER whole_day = 0, 1 / count(*) OVER whole_day, dollars / sum(dollars) OVER whole_day) AS share
    FROM areas
    WINDOW whole_day AS (PARTITION BY pais, fecha, plataforma, campana_original)
)
SELECT
    pais, fecha, plataforma, campana_original, area_metropolitana,
    dollars::DOUBLE AS spend, dollars * tasa AS spend_mxn,
    if(plataforma = 'Facebook', own_clicks, top_clicks * share) AS clics,
    if(plataforma = 'Facebook', own_impressions, top_impressions * share) AS impresiones
FROM shares
LEFT JOIN monthly_fx_rates USING (mes)
