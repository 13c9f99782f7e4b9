WITH daily AS (
    SELECT
        canal, fuente, fecha,
        round(coalesce(100 * sum(leads_without_price) / nullif(sum(total_leads), 0), 0)::DECIMAL(38, 10), 2)::DOUBLE
            AS pct,
        row_number() OVER (PARTITION BY canal, fuente ORDER BY fecha DESC) AS age
    FROM missing_price_by_ad
    GROUP BY canal, fuente, fecha
)
SELECT
    canal, fuente, earlier.fecha AS fecha_anterior, earlier.pct AS pct_anterior, latest.fecha, latest.pct,
    earlier.pct <= 25 AND latest.pct >= 70 AS alerta
FROM daily AS latest
JOIN daily AS earlier USING (canal, fuente)
WHERE latest.age = 1 AND earlier.age = 2
