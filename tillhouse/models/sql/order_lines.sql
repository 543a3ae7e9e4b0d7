SELECT
    order_item_id, order_id, product_id, customer_id, order_date, ordered_at, order_status, currency_code,
    quantity, unit_price_usd, (quantity * unit_price_usd)::DECIMAL(20, 2) AS gross_amount_usd
FROM stg_order_items
JOIN stg_orders USING (order_id)
