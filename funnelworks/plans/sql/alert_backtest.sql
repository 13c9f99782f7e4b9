SELECT
    tipo, canal, anuncio, min(dia) AS primer_dia, max(dia) AS ultimo_dia, count(*) AS dias_activa,
    count(*) FILTER (nueva) AS episodios, arg_min(leads, dia) AS leads, arg_min(pct, dia) AS pct
FROM active_alert_days
GROUP BY ALL
