-- A full rebuild from the current orders and lines.
SELECT
    md5(o.order_id::VARCHAR) AS order_key, o.order_id, md5(o.customer_id::VARCHAR) AS customer_key,
    strftime(o.order_date, '%Y%m%d')::INT AS order_date_key, o.order_status, o.currency_code,
    count(*) AS num_line_items, sum(quantity)::BIGINT AS total_quantity,
    sum(amount)::DECIMAL(20, 2) AS gross_amount_usd,
    sum(round(amount * ifnull(rate_to_usd, 1)::DECIMAL(17, 8), 2))::DECIMAL(20, 2) AS gross_amount_local
FROM merge_order_updates o
JOIN (SELECT *, (quantity * unit_price_usd)::DECIMAL(20, 2) AS amount FROM current_order_items) USING (order_id)
LEFT JOIN int_fx_daily_rates r ON r.rate_date = o.order_date AND r.currency = o.currency_code
GROUP BY ALL
