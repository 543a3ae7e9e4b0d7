SELECT DISTINCT md5(coalesce(channel, '_dbt_utils_surrogate_key_null_')) AS channel_key, channel AS channel_name
FROM stg_marketing_spend
