-- The ad alerts of every run day.
SELECT dia, canal, anuncio, campana, leads, pct, share, share_base, aporte, leads_base < 5 AS nuevo
FROM ad_run_days
WHERE anuncio <> '(sin anuncio)'
    AND leads >= 10
    AND pct >= 40
    AND round(pct - coalesce(100 * all_base_missing / nullif(all_base_leads, 0), 0), 11) >= 20
    AND share >= 5 AND share < 90
    AND (nuevo OR round(share - share_base, 11) >= 4 OR aporte >= 10)
