SELECT
    line_id, f[1]::DECIMAL(19, 1)::BIGINT AS event_id, f[2] AS session_id, f[3]::DECIMAL(19, 1)::BIGINT AS customer_id,
    f[4] AS event_type, f[5] AS page_url, f[6] AS event_timestamp, reject_reason
FROM (
    SELECT
        line_id,
        CASE
            WHEN fields IS NULL THEN 'shape'
            WHEN fields[1] NOT SIMILAR TO '\d{1,18}(\.0)?' OR fields[3] NOT SIMILAR TO '\d{1,18}(\.0)?' THEN 'type'
        END AS reject_reason,
        if(reject_reason IS NULL, fields, NULL) AS f
    FROM export_records
    WHERE starts_with(file_name, 'web_events/')
)
