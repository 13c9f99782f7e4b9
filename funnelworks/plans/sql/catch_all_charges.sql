WITH days AS (
    SELECT checked.*, area.spend::DECIMAL(30, 10) AS charge, corregida > 0 AND coalesce(control, 0) = 0 AS unbacked
    FROM campaign_day_control AS checked
    LEFT JOIN (FROM rebuild_regional_spend WHERE area_metropolitana = 'otros') AS area
        ON area.pais = checked.pais AND area.fecha = checked.fecha
        AND area.plataforma IS NOT DISTINCT FROM checked.plataforma
        AND area.campana_original IS NOT DISTINCT FROM checked.campana_original
    WHERE corregida IS NOT NULL
)
SELECT
    pais, plataforma, campana_original,
    count(*) AS dias,
    round(coalesce(sum(days.control), 0), 6) AS control,
    round(sum(days.corregida), 6) AS corregida,
    round(sum(dif), 6) AS exceso,
    count(charge) AS dias_otros,
    round(coalesce(sum(charge), 0), 6)::DOUBLE AS spend_otros,
    count(*) FILTER (unbacked) AS dias_sin_gasto,
    round(sum(if(unbacked, days.corregida, 0)), 6) AS spend_sin_gasto,
    nullif(list_reduce(list(coalesce(round(abs(charge) * 100), 0)::BIGINT), lambda a, b: gcd(a, b)), 0) / 100
        AS cargo_unitario
FROM days
GROUP BY pais, plataforma, campana_original
HAVING dias_otros + dias_sin_gasto > 0
