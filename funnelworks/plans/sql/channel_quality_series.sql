WITH cells AS (
    SELECT fecha, unnest((SELECT list(DISTINCT canal) FROM missing_price_by_ad)) AS canal
    FROM (SELECT DISTINCT fecha FROM missing_price_by_ad)
),
totals AS (
    SELECT fecha, canal, coalesce(sum(COLUMNS(['total_leads', 'leads_without_price'])), 0)::BIGINT
    FROM cells
    LEFT JOIN missing_price_by_ad USING (fecha, canal)
    GROUP BY ALL
)
SELECT
    *,
    round(coalesce(100 * leads_without_price / nullif(total_leads, 0), 0)::DECIMAL(38, 10), 2)::DOUBLE
        AS pct_without_price
FROM totals
