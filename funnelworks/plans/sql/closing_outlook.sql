WITH qualified AS (
    SELECT
        segmento, spelled, (cierre <= '2026-12-27') IS TRUE AS closed,
        least(cierre, DATE '2026-12-27') - fecha_a_pricing::DATE AS age
    FROM lead_segments AS segments
    JOIN reported_lead_rows USING (nid)
    JOIN official_days USING (nid)
    JOIN platform_spellings ON raw IS NOT DISTINCT FROM segments.plataforma
    WHERE fecha_a_pricing::DATE BETWEEN '2024-01-01' AND '2026-12-27' AND age >= 0
),
hazards AS (
    SELECT age, count(*) FILTER (closed) / sum(count(*)) OVER (ORDER BY age DESC) AS hazard
    FROM qualified
    GROUP BY age
),
by_age AS (
    SELECT
        age,
        (SELECT sum(hazard) FROM hazards WHERE hazards.age <= own.age) AS expected,
        1 - coalesce((SELECT product(1 - hazard) FROM hazards WHERE hazards.age > own.age), 1) AS chance
    FROM hazards AS own
)
SELECT
    segmento, spelled AS plataforma, count(*) AS calificados, count(*) FILTER (closed) AS cierres,
    sum(expected) AS esperados, cierres / nullif(esperados, 0) AS indice, sum(if(closed, 0, chance)) AS pendientes
FROM qualified
JOIN by_age USING (age)
GROUP BY segmento, spelled
