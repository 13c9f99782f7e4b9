-- On the first run every row of the report is an addition.
SELECT 'added' AS cambio, * FROM paid_media_cohort
