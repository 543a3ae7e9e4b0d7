SELECT
    session_id, min(event_at) AS started_at, max(event_at) AS ended_at, count(*) AS event_count,
    count(DISTINCT page_url) AS page_count, any_value(page_url ORDER BY event_at, page_url) AS landing_page,
    any_value(customer_id ORDER BY event_at DESC, customer_id) AS customer_id,
    count(*) FILTER (event_type = 'checkout') > 0 AS checked_out
FROM (SELECT DISTINCT * FROM stg_web_events WHERE session_id IS NOT NULL AND event_at IS NOT NULL)
GROUP BY session_id
