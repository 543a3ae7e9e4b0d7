SELECT
    line_id, f[1] AS spend_date, f[2] AS channel, f[3] AS campaign, f[4]::DECIMAL(12, 2) AS spend_usd,
    f[5]::DECIMAL(19, 1)::BIGINT AS impressions, f[6]::DECIMAL(19, 1)::BIGINT AS clicks, reject_reason
FROM (
    SELECT
        line_id,
        CASE
            WHEN fields IS NULL THEN 'shape'
            WHEN fields[4] NOT SIMILAR TO '-?\d{1,9}(\.\d+)?' THEN 'type'
            WHEN fields[5] NOT SIMILAR TO '\d{1,18}(\.0)?' OR fields[6] NOT SIMILAR TO '\d{1,18}(\.0)?' THEN 'type'
        END AS reject_reason,
        if(reject_reason IS NULL, fields, NULL) AS f
    FROM export_records
    WHERE starts_with(file_name, 'marketing_spend/')
)
