SELECT dia, tipo, canal, anuncio, leads, pct FROM active_alert_days WHERE nueva
