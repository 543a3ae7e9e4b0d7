WITH viewed AS (
    SELECT *, min(event_at) FILTER (event_type = 'product_view') OVER (PARTITION BY session_id) AS view_at
    FROM stg_web_events
    WHERE session_id IS NOT NULL AND event_at IS NOT NULL
),
steps AS (
    SELECT
        min(event_at)::DATE AS session_date, view_at,
        min(event_at) FILTER (event_type = 'add_to_cart' AND event_at >= view_at) AS cart_at,
        max(event_at) FILTER (event_type = 'checkout') AS checkout_at
    FROM viewed
    GROUP BY session_id, view_at
)
SELECT
    session_date, count(*) AS sessions, count(view_at) AS viewed, count(cart_at) AS carted,
    count(*) FILTER (checkout_at >= cart_at) AS checked_out
FROM steps
GROUP BY ALL
