SELECT unnest(generate_series(DATE '2024-12-31', DATE '2026-01-02', INTERVAL 1 DAY))::DATE AS date_day
