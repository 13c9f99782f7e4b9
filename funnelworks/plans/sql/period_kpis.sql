WITH totals AS (
    SELECT
        grano, date_trunc(unit, d)::DATE AS periodo,
        sum(COLUMNS(['imp', 'clk']))::BIGINT, sum(spend) AS spend,
        sum(COLUMNS(['cre', 'cal', 'asg', 'cit', 'cie']))::BIGINT
    FROM (
        SELECT
            *,
            unnest(['dia', 'semana', 'mes', 'trimestre', 'anio']) AS grano,
            unnest(['day', 'week', 'month', 'quarter', 'year']) AS unit
        FROM paid_media_cohort
    )
    GROUP BY ALL
)
SELECT
    *,
    100 * clk / nullif(imp, 0) AS pct_ctr, 100 * cre / nullif(clk, 0) AS pct_lead,
    100 * cal / nullif(cre, 0) AS pct_calificado, 100 * asg / nullif(cal, 0) AS pct_asignado,
    100 * cit / nullif(asg, 0) AS pct_cita, 100 * cie / nullif(cit, 0) AS pct_cierre,
    asg / nullif(cie, 0) AS asg_por_cierre,
    1000 * spend / nullif(imp, 0) AS cpm, spend / nullif(clk, 0) AS cpc, spend / nullif(cre, 0) AS cp_lead,
    spend / nullif(cal, 0) AS cp_calificado, spend / nullif(asg, 0) AS cp_asignado,
    spend / nullif(cit, 0) AS cp_cita, spend / nullif(cie, 0) AS cp_cierre
FROM totals
