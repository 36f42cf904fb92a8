SELECT date_key, full_date, holiday_name, day_of_week FROM dim_date WHERE is_public_holiday ORDER BY full_date
