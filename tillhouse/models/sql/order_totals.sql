SELECT o.*, coalesce(sum(i.quantity * i.unit_price_usd), 0)::DECIMAL(20, 2) AS gross_amount_usd
FROM stg_orders o
LEFT JOIN stg_order_items i USING (order_id)
GROUP BY ALL
