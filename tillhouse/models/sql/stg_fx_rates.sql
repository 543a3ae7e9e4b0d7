SELECT
    if(regexp_full_match(q.rate_date, '\d{4}-\d\d-\d\d'), try_cast(q.rate_date AS DATE), NULL) AS rate_date,
    upper(q.base_currency) AS base_currency, upper(q.currency) AS quote_currency, q.rate_to_usd
FROM fx_rates q
