SELECT order_id, gross_amount_usd AS order_total, sum(quantity * unit_price_usd)::DECIMAL(20, 2) AS items_total
FROM fct_orders
JOIN current_order_items USING (order_id)
GROUP BY ALL
HAVING items_total NOT BETWEEN order_total - 0.01 AND order_total + 0.01
