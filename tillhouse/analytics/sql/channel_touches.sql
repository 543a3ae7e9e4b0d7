SELECT DISTINCT customer_id, event_at AS touched_at,
    lower(regexp_extract(page_url, '[?&]utm_source=([^&#]*)', 1)) AS channel
FROM stg_web_events
WHERE customer_id IS NOT NULL AND event_at IS NOT NULL AND channel <> ''
