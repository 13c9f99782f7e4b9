-- Both kinds of alert on every run day, marked as new if absent the day before.
WITH active AS (
    SELECT dia, 'canal' AS tipo, canal, '' AS anuncio, NULL AS campana, leads, pct, NULL AS aporte
    FROM channel_alert_days
    UNION ALL
    SELECT dia, 'anuncio', canal, anuncio, campana, leads, pct, aporte
    FROM ad_alert_days
)
SELECT *, (dia - 1, tipo, canal, anuncio) NOT IN (SELECT (dia, tipo, canal, anuncio) FROM active) AS nueva
FROM active
