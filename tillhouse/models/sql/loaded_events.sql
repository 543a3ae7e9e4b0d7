-- Cleaned events that keep their load stamp.
SELECT
    * EXCLUDE (event_timestamp, _loaded_at) REPLACE (lower(event_type) AS event_type),
    CASE
        WHEN regexp_full_match(event_timestamp, '\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d{1,6})?')
        THEN try_cast(event_timestamp AS TIMESTAMP)
    END AS event_at,
    _loaded_at
FROM web_events
