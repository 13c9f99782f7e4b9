SELECT
    'canal' AS tipo, canal, '' AS anuncio,
    format(
        '{}: {}% de sus {} leads recientes llegó sin precio; antes era {}%.',
        canal, round(pct)::BIGINT, leads, round(pct_base)::BIGINT
    ) AS texto
FROM channel_alerts
UNION ALL
SELECT
    'anuncio', canal, anuncio,
    format(
        '{}: {}% de sus {} leads llegó sin precio. Trae {}% del canal (antes {}%) y {}% de sus faltantes.',
        anuncio, round(pct)::BIGINT, leads, round(share)::BIGINT, round(share_base)::BIGINT, round(aporte)::BIGINT
    )
FROM ad_alerts
