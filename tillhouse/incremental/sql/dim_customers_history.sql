SELECT
    customer_id, (row_number() OVER in_order)::INT AS version_no, first_name, last_name, email, country_code,
    _loaded_at AS valid_from, lead(_loaded_at) OVER in_order AS valid_to,
    valid_to IS NULL AND customer_id IN (SELECT customer_id FROM shop_customers) AS is_current
FROM (
    SELECT *, [first_name, last_name, email, country_code] AS tracked
    FROM customer_sightings
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY customer_id ORDER BY _loaded_at)
)
WINDOW in_order AS (PARTITION BY customer_id ORDER BY _loaded_at)
