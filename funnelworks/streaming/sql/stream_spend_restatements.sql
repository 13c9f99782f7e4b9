SELECT coalesce(campana, '') AS campana, fecha, spend_mxn, clics, impresiones, fetched_at, page_id
FROM newest_readings
