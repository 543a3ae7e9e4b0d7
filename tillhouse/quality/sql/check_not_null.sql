SELECT * FROM stg_web_events WHERE event_id IS NULL
