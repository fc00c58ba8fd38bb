-- The median price over the seven days up to each listing.
WITH series AS (
    SELECT listing_id, price,
        CASE WHEN regexp_full_match(created, '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}')
            THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_at
    FROM train_listings
    WHERE created_at IS NOT NULL
)
SELECT listing_id, median(price) OVER frame AS price_median
FROM series
WINDOW frame AS (ORDER BY created_at RANGE INTERVAL '167:59:59.999999' PRECEDING)
