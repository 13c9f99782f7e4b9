WITH funnel AS (
    SELECT
        canal, count(DISTINCT lead.nid) AS registros, count(fecha_a_pricing) AS calificados,
        count(DISTINCT assignments.nid) AS asignados
    FROM benchmark_leads AS lead
    LEFT JOIN assignments ON assignments.nid = lead.nid
    GROUP BY canal
)
SELECT
    canal, round(spend)::DOUBLE AS inversion_usd, registros, calificados, asignados,
    round((spend / nullif(registros, 0))::DECIMAL(38, 10), 2)::DOUBLE AS cpl_usd,
    round((spend / nullif(calificados, 0))::DECIMAL(38, 10), 2)::DOUBLE AS cpql_usd,
    round((spend / nullif(asignados, 0))::DECIMAL(38, 10), 2)::DOUBLE AS cpla_usd,
    round((100 * calificados / nullif(registros, 0))::DECIMAL(38, 10), 1)::DOUBLE AS pct_reg_a_calif,
    round((100 * asignados / nullif(calificados, 0))::DECIMAL(38, 10), 1)::DOUBLE AS pct_calif_a_asig
FROM benchmark_spend
JOIN funnel USING (canal)
