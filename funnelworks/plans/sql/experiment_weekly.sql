WITH weeks AS (
    SELECT
        date_trunc('week', fecha)::DATE AS semana, grupo, sum(gasto_usd) AS gasto,
        sum(COLUMNS(['leads', 'calificados', 'calif_mm_inmo']))::BIGINT
    FROM experiment_daily
    WHERE fecha >= '2026-12-09'
    GROUP BY ALL
)
SELECT
    semana,
    dp.gasto AS dp_gasto, dp.leads AS dp_leads, dp.calificados AS dp_calificados,
    dp.calif_mm_inmo AS dp_calif_mm_inmo, dp.gasto / nullif(dp.calificados, 0) AS dp_cpql,
    seg.gasto AS seg_gasto, seg.leads AS seg_leads, seg.calificados AS seg_calificados,
    seg.calif_mm_inmo AS seg_calif_mm_inmo, seg.gasto / nullif(seg.calificados, 0) AS seg_cpql
FROM weeks AS dp
JOIN weeks AS seg USING (semana)
WHERE dp.grupo = 'DP' AND seg.grupo = 'SEG'
