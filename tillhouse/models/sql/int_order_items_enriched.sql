SELECT
    l.*,
    ifnull(r.rate_to_usd, 1) AS fx_rate,
    round(l.gross_amount_usd * fx_rate::DECIMAL(17, 8), 2)::DECIMAL(20, 2) AS gross_amount_local
FROM order_lines l
LEFT JOIN int_fx_daily_rates r ON r.rate_date = l.order_date AND r.currency = l.currency_code
