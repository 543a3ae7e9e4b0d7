SELECT g.rate_date, g.currency, q.rate_to_usd
FROM (SELECT unnest((SELECT list(date_day) FROM calendar_days)) AS rate_date, currency FROM currency_domain) g
LEFT JOIN stg_fx_rates q ON (q.rate_date, q.quote_currency) = (g.rate_date, g.currency)
