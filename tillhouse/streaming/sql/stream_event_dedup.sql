SELECT DISTINCT * FROM stg_web_events
