SELECT
    event_at::DATE AS event_date, count(*) AS event_count, count(*) FILTER (delay < 0) AS early_count,
    count(*) FILTER (delay > 7200) AS late_2h_count, count(*) FILTER (delay > 86400) AS late_24h_count,
    max(delay) AS max_lag_seconds, max(_loaded_at) AS last_loaded_at
FROM (SELECT *, datediff('second', event_at, _loaded_at) AS delay FROM loaded_events)
GROUP BY ALL
