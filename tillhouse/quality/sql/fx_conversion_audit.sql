WITH usable AS (
    SELECT DISTINCT quote_currency, rate_date
    FROM stg_fx_rates
    WHERE rate_to_usd IS NOT NULL AND rate_date IN (FROM calendar_days)
),
judged AS (
    SELECT
        o.*,
        o.order_date - q.rate_date AS age,
        CASE
            WHEN o.currency_code = 'USD' THEN 'base'
            WHEN o.order_date NOT IN (FROM calendar_days) THEN 'outside_calendar'
            WHEN o.currency_code NOT IN (SELECT quote_currency FROM usable) THEN 'unknown_currency'
            WHEN age IS NULL THEN 'before_first_quote'
            WHEN age = 0 THEN 'quoted'
            ELSE 'carried'
        END AS rate_source
    FROM order_totals o
    ASOF LEFT JOIN usable q ON q.quote_currency = o.currency_code AND q.rate_date <= o.order_date
)
SELECT
    currency_code, rate_source, count(*) AS order_count, sum(gross_amount_usd)::DECIMAL(20, 2) AS gross_amount_usd,
    (max(age) FILTER (rate_source IN ('quoted', 'carried')))::INT AS max_rate_age_days
FROM judged
GROUP BY ALL
