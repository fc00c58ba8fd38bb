-- Price statistics over each listing and the six before it.
WITH series AS (
    SELECT listing_id, price,
        CASE WHEN regexp_full_match(created, '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}')
            THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_at
    FROM train_listings
    WHERE created_at IS NOT NULL
)
SELECT listing_id, count(price) OVER frame AS price_count, (sum(price) OVER frame)::BIGINT AS price_sum,
    avg(price) OVER frame AS price_mean, min(price) OVER frame AS price_min, max(price) OVER frame AS price_max,
    median(price) OVER frame AS price_median,
    var_samp(price) OVER frame AS price_var, stddev_samp(price) OVER frame AS price_std,
    CASE WHEN price_count = 7 THEN price_mean END AS full_mean
FROM series
WINDOW frame AS (ORDER BY created_at, listing_id ROWS 6 PRECEDING)
