-- Cost per click is worked out in whole cents, because dividing decimals gives a double here.
SELECT
    md5(
        coalesce(spend_date::VARCHAR, '_dbt_utils_surrogate_key_null_') || '-'
        || coalesce(channel, '_dbt_utils_surrogate_key_null_')
    ) AS marketing_spend_key,
    md5(coalesce(channel, '_dbt_utils_surrogate_key_null_')) AS channel_key,
    strftime(spend_date, '%Y%m%d')::INT AS spend_date_key,
    * EXCLUDE (channel),
    if(
        clicks > 0, sign(spend_usd) * (((abs(spend_usd) * 200)::HUGEINT + clicks) // (2 * clicks::HUGEINT)) * 0.01, 0
    )::DECIMAL(12, 2) AS cost_per_click
FROM stg_marketing_spend
