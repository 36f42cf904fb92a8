SELECT count(*) AS total_days, count(*) FILTER (WHERE is_weekend) AS weekend_days,
       count(*) FILTER (WHERE is_public_holiday) AS holidays FROM dim_date
