SELECT
    order_id, customer_id, ordered_at,
    coalesce(
        arg_max(country_code, _loaded_at) FILTER (_loaded_at <= ordered_at), arg_min(country_code, _loaded_at)
    ) AS country_at_order,
    any_value(country_code) FILTER (in_snapshot) AS current_country
FROM stg_orders
LEFT JOIN customer_sightings USING (customer_id)
GROUP BY order_id, customer_id, ordered_at
