SELECT md5(product_id::VARCHAR) AS product_key, * FROM stg_products
