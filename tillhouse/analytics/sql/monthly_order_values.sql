SELECT date_trunc('month', order_date)::DATE AS order_month, currency_code, list(gross_amount_usd) AS order_values
FROM order_totals
SEMI JOIN stg_order_items USING (order_id)
GROUP BY ALL
