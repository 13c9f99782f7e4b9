SELECT * EXCLUDE (dia) FROM channel_alert_days WHERE dia = '2026-12-28'
