-- The order lines once all updates are applied.
SELECT order_item_id, order_id, product_id, quantity, unit_price_usd
FROM (SELECT * FROM shop_order_items UNION ALL BY NAME SELECT * FROM order_item_updates)
QUALIFY row_number() OVER (PARTITION BY order_item_id ORDER BY update_id DESC NULLS LAST) = 1 AND is_deleted IS NOT TRUE
