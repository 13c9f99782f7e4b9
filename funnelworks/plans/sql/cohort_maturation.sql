WITH cohorts AS (
    SELECT nid, date_trunc('month', creado)::DATE AS cohorte, count(*) OVER (PARTITION BY cohorte) AS leads
    FROM lead_milestones
    WHERE creado IS NOT NULL
),
monthly AS (
    SELECT cohorte, etapa, date_trunc('month', fecha)::DATE AS mes, leads, count(*) AS eventos
    FROM lead_stage_events
    JOIN cohorts USING (nid)
    WHERE etapa <> 'creado'
    GROUP BY ALL
)
SELECT
    *,
    (sum(eventos) OVER (PARTITION BY cohorte, etapa ORDER BY mes))::BIGINT AS acumulado,
    100 * acumulado / leads AS pct_acumulado
FROM monthly
