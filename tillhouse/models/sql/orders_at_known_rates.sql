SELECT
    order_id, order_date, currency_code, sum(amount)::DECIMAL(20, 2) AS gross_amount_usd, fx_rate,
    sum(round(amount * fx_rate::DECIMAL(17, 8), 2))::DECIMAL(20, 2) AS gross_amount_local
FROM (
    SELECT
        o.*,
        coalesce(quantity * unit_price_usd, 0)::DECIMAL(20, 2) AS amount,
        if(
            currency_code = 'USD', 1,
            (SELECT max(rate_to_usd) FROM int_fx_daily_rates WHERE rate_date = order_date AND currency = currency_code)
        ) AS fx_rate
    FROM stg_orders o
    LEFT JOIN stg_order_items USING (order_id)
)
GROUP BY ALL
