SELECT
    e.event_id, e.session_id, md5(e.customer_id::VARCHAR) AS customer_key,
    strftime(e.event_at, '%Y%m%d')::INT AS event_date_key, e.event_type, e.page_url, e.event_at
FROM stg_web_events e
