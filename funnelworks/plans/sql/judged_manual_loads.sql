-- Every manual row with the reason for rejecting it, or null.
SELECT
    CASE
        WHEN fecha IS NULL OR campana_original IS NULL THEN 'sin llave'
        WHEN count(DISTINCT (spend, clics, impresiones, cargado_por))
            OVER (PARTITION BY fecha, campana_original, cargado_en) > 1 THEN 'en conflicto'
    END AS motivo,
    *
FROM manual_loads
