SELECT
    date_day,
    count(DISTINCT session_id) FILTER (event_at::DATE = date_day) AS sessions_1d,
    count(DISTINCT customer_id) FILTER (event_at::DATE = date_day) AS customers_1d,
    count(DISTINCT session_id) AS sessions_28d,
    count(DISTINCT customer_id) AS customers_28d
FROM calendar_days
LEFT JOIN stg_web_events ON event_at::DATE BETWEEN date_day - 27 AND date_day
GROUP BY date_day
