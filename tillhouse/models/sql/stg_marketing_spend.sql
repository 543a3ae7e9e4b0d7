SELECT * EXCLUDE (_loaded_at) REPLACE (
    if(regexp_full_match(spend_date, '\d{4}-\d\d-\d\d'), try_cast(spend_date AS DATE), NULL) AS spend_date,
    lower(channel) AS channel
)
FROM marketing_spend
