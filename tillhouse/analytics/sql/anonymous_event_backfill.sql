WITH seen AS (
    SELECT session_id, event_at, min(customer_id) AS customer_id
    FROM stg_web_events
    WHERE customer_id IS NOT NULL AND event_at IS NOT NULL
    GROUP BY session_id, event_at
)
SELECT
    e.event_id, e.session_id, e.event_at,
    coalesce(e.customer_id, earlier.customer_id, later.customer_id) AS customer_id,
    CASE
        WHEN e.customer_id IS NOT NULL THEN 'own'
        WHEN earlier.customer_id IS NOT NULL THEN 'earlier'
        WHEN later.customer_id IS NOT NULL THEN 'later'
        ELSE 'none'
    END AS resolution
FROM stg_web_events e
ASOF LEFT JOIN seen earlier ON earlier.session_id = e.session_id AND earlier.event_at <= e.event_at
ASOF LEFT JOIN seen later ON later.session_id = e.session_id AND later.event_at > e.event_at
