-- A first run has no saved state, so it finds every alert new.
SELECT
    * EXCLUDE (dia) REPLACE (true AS nueva),
    (row_number() OVER (ORDER BY canal, tipo = 'anuncio', aporte DESC, anuncio))::INT AS orden
FROM active_alert_days
WHERE dia = '2026-12-28'
