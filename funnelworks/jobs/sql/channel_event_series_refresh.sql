SELECT * FROM channel_event_series
