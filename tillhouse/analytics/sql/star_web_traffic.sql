SELECT
    year(date_day)::INT AS year, month(date_day)::INT AS month,
    CASE
        WHEN e.customer_id IS NULL THEN 'anonymous'
        WHEN c.customer_id IS NULL THEN 'unknown'
        ELSE 'customer'
    END AS audience,
    upper(c.country) AS country_code, event_type, count(*) AS event_count,
    count(*) FILTER (isodow(date_day) > 5) AS weekend_events, count(DISTINCT session_id) AS session_count
FROM stg_web_events e
LEFT JOIN shop_customers c ON c.customer_id = e.customer_id
LEFT JOIN calendar_days ON date_day = event_at::DATE
GROUP BY ALL
