SELECT session_id, count(*) FILTER (event_type = 'checkout') > 0 AS checked_out
FROM events_with_session_start
WHERE started_at >= '2025-10-01'
GROUP BY session_id
HAVING count(*) FILTER (event_type = 'checkout' AND event_at <= started_at + INTERVAL 60 SECOND) = 0
