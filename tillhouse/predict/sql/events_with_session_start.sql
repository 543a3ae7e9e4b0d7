SELECT *, min(event_at) OVER (PARTITION BY session_id) AS started_at
FROM loaded_events
WHERE session_id IS NOT NULL AND event_at IS NOT NULL
