-- The latest mean price over seven days at each unlabeled listing's time.
WITH series AS (
    SELECT listing_id, price,
        CASE WHEN regexp_full_match(created, '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}')
            THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_at
    FROM train_listings
    WHERE created_at IS NOT NULL
), asked AS (
    SELECT listing_id, price,
        CASE WHEN regexp_full_match(created, '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}')
            THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_at
    FROM test_listings
), rolled AS (
    SELECT *, avg(price) OVER (ORDER BY created_at RANGE INTERVAL '167:59:59.999999' PRECEDING) AS mean_price
    FROM series
), known AS (
    SELECT created_at, arg_max(mean_price, listing_id) AS mean_price
    FROM rolled WHERE rolled.mean_price IS NOT NULL GROUP BY created_at
)
SELECT listing_id, mean_price AS feature_price_rollup_7_days, mean_price - price AS feature_history_price_diff
FROM asked t ASOF LEFT JOIN known h ON t.created_at >= h.created_at
