SELECT
    event_id, nullif(session_id, '') AS session_id, customer_id, nullif(event_type, '') AS event_type,
    nullif(page_url, '') AS page_url, nullif(event_timestamp, '') AS event_timestamp
FROM web_events
