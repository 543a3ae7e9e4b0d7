SELECT order_status, count(*) AS n_records
FROM stg_orders
WHERE order_status NOT IN ('placed', 'shipped', 'delivered', 'cancelled', 'returned')
GROUP BY ALL
