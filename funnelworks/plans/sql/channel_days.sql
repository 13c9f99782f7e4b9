-- Every day since the single channel was launched.
SELECT unnest(generate_series(DATE '2026-09-07', DATE '2026-12-28', INTERVAL 1 DAY))::DATE AS fecha
