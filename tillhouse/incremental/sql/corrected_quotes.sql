WITH winners AS (
    SELECT
        if(regexp_full_match(q.rate_date, '\d{4}-\d\d-\d\d'), try_cast(q.rate_date AS DATE), NULL) AS day,
        upper(currency) AS code,
        arg_max(rate_to_usd, (pull_date, rate_to_usd)) AS rate
    FROM source_fx_fallback q
    WHERE payload_id IS NOT NULL AND rate_to_usd IS NOT NULL AND day IS NOT NULL
    GROUP BY ALL
)
SELECT rate_date, quote_currency, rate_to_usd FROM stg_fx_rates ANTI JOIN winners ON day = rate_date AND code = quote_currency
UNION ALL
FROM winners
