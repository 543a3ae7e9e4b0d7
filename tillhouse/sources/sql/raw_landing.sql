SELECT * REPLACE (strftime(order_date, '%Y-%m-%d %H:%M:%S') AS order_date, '2026-01-06 02:00:00' AS _loaded_at)
FROM shop_orders
