SELECT
    customer_id, coalesce(o.order_count, 0) AS order_count, coalesce(o.returned, 0) AS returned_orders,
    first_order_at, last_order_at, coalesce(o.amount, 0)::DECIMAL(20, 2) AS gross_amount_usd,
    t.category AS top_category, coalesce(e.events, 0) AS event_count, last_event_at
FROM shop_customers
LEFT JOIN (
    SELECT
        customer_id, count(*) AS order_count, count(*) FILTER (order_status = 'returned') AS returned,
        min(ordered_at) AS first_order_at, max(ordered_at) AS last_order_at, sum(gross_amount_usd) AS amount
    FROM order_totals
    GROUP BY ALL
) o USING (customer_id)
LEFT JOIN (
    SELECT customer_id, category
    FROM order_lines
    JOIN shop_products USING (product_id)
    GROUP BY customer_id, category
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY sum(gross_amount_usd) DESC, category) = 1
) t USING (customer_id)
LEFT JOIN (
    SELECT customer_id, count(*) AS events, max(event_at) AS last_event_at FROM stg_web_events GROUP BY ALL
) e USING (customer_id)
