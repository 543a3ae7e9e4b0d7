SELECT
    e.event_id, e.session_id, md5(e.customer_id::VARCHAR) AS customer_key,
    strftime(e.event_at, '%Y%m%d')::INT AS event_date_key, e.event_type, e.page_url, e.event_at
FROM loaded_events e
WHERE event_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY _loaded_at DESC, event_at DESC, session_id DESC, customer_id DESC, event_type DESC, page_url DESC
)
