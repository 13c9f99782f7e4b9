SELECT * FROM missing_price_history WHERE fecha >= '2026-09-29'
