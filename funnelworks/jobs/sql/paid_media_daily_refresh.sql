SELECT * FROM paid_media_daily
