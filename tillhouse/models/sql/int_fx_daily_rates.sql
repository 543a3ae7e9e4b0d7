SELECT g.rate_date, g.currency, if(g.currency = 'USD', 1, coalesce(g.rate_to_usd, known.rate)) AS rate_to_usd
FROM fx_quote_grid g
ASOF LEFT JOIN (
    SELECT rate_date, currency, max(rate_to_usd) AS rate FROM fx_quote_grid WHERE rate_to_usd IS NOT NULL GROUP BY ALL
) known ON known.currency = g.currency AND known.rate_date <= g.rate_date
