SELECT * EXCLUDE (_loaded_at) FROM shop_order_items
