WITH answered AS (
    SELECT pull_date, payload_id, priority, rate_date, base_currency, currency, rate_to_usd
    FROM source_fx_json
    JOIN fx_payloads USING (payload_id)
    QUALIFY rank() OVER (PARTITION BY pull_date ORDER BY priority, payload_id) = 1
)
SELECT * FROM answered
UNION ALL
SELECT pull_date, NULL, NULL, '2025-01-01', 'USD', unnest(['EUR', 'GBP', 'JPY', 'CAD']),
    unnest([0.92, 0.79, 157.0, 1.44])
FROM (SELECT pull_date FROM fx_payloads EXCEPT SELECT pull_date FROM answered)
