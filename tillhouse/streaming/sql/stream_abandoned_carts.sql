SELECT s.*
FROM (
    SELECT
        session_id, min(customer_id) AS customer_id,
        min(event_at) FILTER (event_type = 'add_to_cart') AS first_cart_at,
        max(event_at) FILTER (event_type = 'add_to_cart') AS last_cart_at
    FROM stg_web_events
    WHERE session_id IS NOT NULL AND event_at IS NOT NULL
    GROUP BY ALL
) s
ANTI JOIN (SELECT * FROM stg_web_events WHERE event_type = 'checkout') e
    ON e.session_id = s.session_id AND e.event_at BETWEEN s.last_cart_at AND s.last_cart_at + INTERVAL 60 MINUTE
WHERE s.last_cart_at IS NOT NULL
