SELECT DISTINCT unnest(list_append(list(quote_currency), 'USD')) AS currency FROM stg_fx_rates
