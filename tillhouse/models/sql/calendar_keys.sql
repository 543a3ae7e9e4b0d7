SELECT strftime(date_day, '%Y%m%d')::INT AS date_key, date_day FROM calendar_days
