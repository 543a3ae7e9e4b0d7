SELECT rate_date, currency, rate AS rate_to_usd, rate IS NULL AS is_gap, order_count
FROM (
    SELECT
        g.*,
        if(
            currency = 'USD', 1,
            (SELECT max(rate_to_usd) FROM stg_fx_rates q WHERE q.rate_date = g.rate_date AND quote_currency = currency)
        ) AS rate,
        (SELECT count(*) FROM stg_orders WHERE order_date = rate_date AND currency_code = currency) AS order_count
    FROM (
        SELECT unnest((SELECT list(date_day) FROM calendar_days)) AS rate_date, currency
        FROM (SELECT quote_currency AS currency FROM stg_fx_rates UNION SELECT currency_code FROM stg_orders)
    ) g
)
