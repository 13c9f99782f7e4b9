WITH totals AS (
    SELECT
        CASE WHEN grouping(pl) = 0 THEN 'campana' ELSE 'subfuente' END AS nivel, fid, sub, pl, cmp,
        sum(COLUMNS(['imp', 'clk']))::BIGINT, sum(spend) AS spend,
        sum(COLUMNS(['cre', 'cal', 'asg', 'cie']))::BIGINT
    FROM paid_media_cohort
    GROUP BY GROUPING SETS ((fid, sub), (fid, sub, pl, cmp))
)
SELECT
    *,
    100 * clk / nullif(imp, 0) AS pct_ctr, 100 * cal / nullif(cre, 0) AS pct_calificado,
    spend / nullif(clk, 0) AS cpc, spend / nullif(cre, 0) AS cp_lead,
    spend / nullif(cal, 0) AS cp_calificado, spend / nullif(cie, 0) AS cp_cierre
FROM totals
