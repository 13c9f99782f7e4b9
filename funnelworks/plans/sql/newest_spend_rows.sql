SELECT *
FROM regional_spend
ORDER BY fecha DESC NULLS LAST, COLUMNS(* EXCLUDE (fecha)) NULLS FIRST
LIMIT 5
