SELECT
    strftime(d, '%Y%m%d')::INT AS date_key, d AS date_day,
    year(d)::INT AS year, quarter(d)::INT AS quarter, month(d)::INT AS month, strftime(d, '%b') AS month_name,
    day(d)::INT AS day_of_month, strftime(d, '%w')::INT AS day_of_week, strftime(d, '%a') AS day_name,
    isodow(d) > 5 AS is_weekend, d IN (SELECT date_day FROM calendar_days) AS in_calendar
FROM (SELECT unnest(generate_series(min(order_date), max(order_date), INTERVAL 1 DAY))::DATE AS d FROM stg_orders)
