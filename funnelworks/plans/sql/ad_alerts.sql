SELECT * EXCLUDE (dia) FROM ad_alert_days WHERE dia = '2026-12-28'
