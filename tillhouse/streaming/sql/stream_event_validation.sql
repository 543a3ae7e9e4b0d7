SELECT load_date, verdict, count(*) AS row_count
FROM (
    SELECT
        _loaded_at::DATE AS load_date,
        CASE
            WHEN event_id IS NULL THEN 'missing_id'
            WHEN event_at IS NULL THEN 'bad_time'
            WHEN coalesce(event_type, '') NOT IN ('page_view', 'search', 'product_view', 'add_to_cart', 'checkout')
                THEN 'bad_type'
            WHEN customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM shop_customers)
                THEN 'unknown_customer'
            ELSE 'ok'
        END AS verdict
    FROM loaded_events
)
GROUP BY ALL
