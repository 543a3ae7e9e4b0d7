SELECT * EXCLUDE (_loaded_at) RENAME (price_usd AS list_price_usd) FROM shop_products
