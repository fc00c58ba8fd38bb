-- The median history price over the day before each unlabeled listing.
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
)
SELECT t.listing_id, count(h.price) AS price_count, median(h.price) AS price_median
FROM asked t LEFT JOIN series h ON h.created_at > t.created_at - INTERVAL 24 HOURS AND h.created_at < t.created_at
GROUP BY t.listing_id
