WITH readings AS (
    SELECT fecha, campana, list(spend_mxn ORDER BY fetched_at, page_id, posicion) AS amounts
    FROM parse_insight_records
    WHERE fecha IS NOT NULL
    GROUP BY ALL
)
SELECT
    fecha, count(*) AS campanas, sum(len(amounts))::BIGINT AS lecturas,
    count(*) FILTER (amounts[1] <> amounts[-1]) AS corregidas,
    sum(amounts[1]) AS mxn_inicial, sum(amounts[-1]) AS mxn_final
FROM readings
GROUP BY fecha
