SELECT e.customer_id, e.event_at AS checkout_at, o.order_id, o.ordered_at
FROM stg_web_events e
LEFT JOIN stg_orders o
    ON o.customer_id = e.customer_id AND o.ordered_at BETWEEN e.event_at AND e.event_at + INTERVAL 30 MINUTE
WHERE e.event_type = 'checkout' AND e.customer_id IS NOT NULL AND e.event_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY e.customer_id, e.event_at ORDER BY o.ordered_at, o.order_id) = 1
