WITH views AS (
    SELECT customer_id, event_at, regexp_extract(page_url, '\d+')::BIGINT AS product_id
    FROM stg_web_events
    WHERE event_type = 'product_view' AND event_at IS NOT NULL
        AND regexp_full_match(page_url, '(?s)/p/\d{1,18}([?#].*)?')
),
followed AS (
    SELECT *, EXISTS (
        SELECT 1
        FROM order_lines l
        WHERE l.customer_id = v.customer_id AND l.product_id = v.product_id
            AND l.ordered_at BETWEEN v.event_at AND v.event_at + INTERVAL 168 HOUR
    ) AS bought
    FROM views v
)
SELECT
    product_id, count(event_at) AS view_count, count(DISTINCT customer_id) AS viewers,
    count(DISTINCT customer_id) FILTER (bought) AS buyers
FROM shop_products
LEFT JOIN followed USING (product_id)
GROUP BY ALL
