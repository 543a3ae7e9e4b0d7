SELECT
    currency,
    (SELECT count(rate_to_usd) FROM stg_fx_rates WHERE quote_currency = currency) AS quote_count,
    (SELECT count(*) FROM stg_orders WHERE currency_code = currency) AS order_count
FROM currency_domain
