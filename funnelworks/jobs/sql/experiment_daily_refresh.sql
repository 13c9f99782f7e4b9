SELECT * FROM experiment_daily
