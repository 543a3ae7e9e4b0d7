SELECT * EXCLUDE (_loaded_at) FROM loaded_events
