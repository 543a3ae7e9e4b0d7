SELECT
    md5(c.customer_id::VARCHAR) AS customer_key, c.customer_id, c.first_name, c.last_name,
    format('{} {}', c.first_name, c.last_name) AS full_name, c.email, c.country_code, c.created_at
FROM stg_customers c
