-- Every sighting of a customer, current or earlier, with names title-cased letter by letter.
SELECT
    customer_id,
    array_to_string([
        if(i = 1 OR regexp_matches(first_name[i - 1], '[\s\v-]'), upper(first_name[i]), lower(first_name[i]))
        FOR i IN range(1, length(first_name) + 1)
    ], '') AS first_name,
    array_to_string([
        if(i = 1 OR regexp_matches(last_name[i - 1], '[\s\v-]'), upper(last_name[i]), lower(last_name[i]))
        FOR i IN range(1, length(last_name) + 1)
    ], '') AS last_name,
    lower(email) AS email,
    upper(country) AS country_code,
    created_at,
    _loaded_at,
    in_snapshot
FROM (
    SELECT *, true AS in_snapshot FROM shop_customers
    UNION ALL
    SELECT *, false FROM customer_versions
)
