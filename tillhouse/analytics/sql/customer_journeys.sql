SELECT list(t.channel ORDER BY t.touched_at, t.channel) AS channels, o.ordered_at IS NOT NULL AS is_won
FROM channel_touches t
ASOF LEFT JOIN stg_orders o ON o.customer_id = t.customer_id AND o.ordered_at >= t.touched_at
GROUP BY t.customer_id, o.ordered_at
