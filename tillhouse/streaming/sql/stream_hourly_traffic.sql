SELECT
    date_trunc('hour', event_at) AS hour_start, event_type,
    count(*) AS event_count, count(*) - count(customer_id) AS anonymous_count
FROM stg_web_events
WHERE event_at IS NOT NULL
GROUP BY ALL
