WITH totals AS (
    SELECT
        ventana, fuente, plataforma,
        coalesce(sum(COLUMNS(['imp', 'clk'])), 0)::BIGINT, coalesce(sum(spend), 0) AS spend,
        coalesce(sum(COLUMNS(['cre', 'cal', 'asg', 'cit', 'cie'])), 0)::BIGINT
    FROM dashboard_filters
    LEFT JOIN paid_media_cohort
        ON d >= since AND (fuente = 'Todas' OR fid = code) AND plataforma IN ('Todas', pl)
    GROUP BY ALL
)
SELECT
    *,
    spend / nullif(cre, 0) AS cp_lead, spend / nullif(cal, 0) AS cp_calificado, spend / nullif(cie, 0) AS cp_cierre
FROM totals
