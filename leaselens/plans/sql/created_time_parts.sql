-- The calendar fields of each readable creation time.
WITH timed AS (
    SELECT listing_id, price,
        CASE WHEN regexp_full_match(created, '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}')
            THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_at
    FROM train_listings
)
SELECT listing_id, created_at,
    year(created_at)::INTEGER AS feature_time_year,
    month(created_at)::INTEGER AS feature_time_month,
    day(created_at)::INTEGER AS feature_time_day,
    hour(created_at)::INTEGER AS feature_time_hour,
    minute(created_at)::INTEGER AS feature_time_minute,
    second(created_at)::INTEGER AS feature_time_second,
    (isodow(created_at) - 1)::INTEGER AS feature_time_weekday
FROM timed
