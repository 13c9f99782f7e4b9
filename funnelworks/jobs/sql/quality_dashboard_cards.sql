WITH totals AS (
    SELECT canal, sum(COLUMNS(['total_leads', 'leads_with_price', 'leads_without_price']))::BIGINT
    FROM missing_price_by_ad
    WHERE fecha <= '2026-12-28'
    GROUP BY canal
)
SELECT
    *,
    round(coalesce(100 * leads_without_price / nullif(total_leads, 0), 0)::DECIMAL(38, 10), 2)::DOUBLE
        AS pct_without_price,
    CASE WHEN pct_without_price > 30 THEN 'critical' WHEN pct_without_price > 15 THEN 'warning' ELSE 'good' END
        AS severity
FROM totals
