SELECT *
FROM cleaned_customer_rows
QUALIFY row_number() OVER (PARTITION BY customer_id, _loaded_at ORDER BY in_snapshot DESC) = 1
