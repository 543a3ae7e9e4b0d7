SELECT o.order_id, t.channel, t.touched_at, o.gross_amount_usd
FROM order_totals o
LEFT JOIN channel_touches t
    ON t.customer_id = o.customer_id AND t.touched_at BETWEEN o.ordered_at - INTERVAL 720 HOUR AND o.ordered_at
QUALIFY row_number() OVER (PARTITION BY o.order_id ORDER BY t.touched_at DESC, t.channel) = 1
