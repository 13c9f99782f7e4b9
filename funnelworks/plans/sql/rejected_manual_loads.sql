SELECT * FROM judged_manual_loads WHERE motivo IS NOT NULL
