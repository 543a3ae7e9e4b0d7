WITH marked AS (
    SELECT
        customer_id, if(customer_id IS NULL, session_id, NULL) AS anonymous_id, event_at, event_type,
        coalesce(
            event_at > lag(event_at) OVER (PARTITION BY customer_id, anonymous_id ORDER BY event_at)
                + INTERVAL 30 MINUTE,
            true
        ) AS starts
    FROM stg_web_events
    WHERE event_at IS NOT NULL AND (customer_id IS NOT NULL OR session_id IS NOT NULL)
)
SELECT
    customer_id, anonymous_id AS session_id, visit_no, min(event_at) AS started_at, max(event_at) AS ended_at,
    count(*) AS event_count, count(*) FILTER (event_type = 'checkout') AS checkout_count
FROM (
    SELECT *, count(*) FILTER (starts) OVER (PARTITION BY customer_id, anonymous_id ORDER BY event_at) AS visit_no
    FROM marked
)
GROUP BY ALL
