SELECT canal, anuncio, leads, sin_precio, leads_base, sin_precio_base, pct, pct_base, share, share_base, aporte, campana
FROM ad_run_days
WHERE dia = '2026-12-28'
