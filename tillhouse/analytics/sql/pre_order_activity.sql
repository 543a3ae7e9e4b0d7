SELECT
    o.order_id, o.customer_id, count(e.event_at) AS event_count,
    count(*) FILTER (e.event_type = 'product_view') AS product_views,
    count(*) FILTER (e.event_type = 'add_to_cart') AS cart_adds, max(e.event_at) AS last_event_at
FROM stg_orders o
LEFT JOIN stg_web_events e
    ON e.customer_id = o.customer_id AND e.event_at >= o.ordered_at - INTERVAL 168 HOUR AND e.event_at < o.ordered_at
GROUP BY ALL
