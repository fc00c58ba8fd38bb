-- The history in the day before the first dated unlabeled listing.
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
    WHERE created_at IS NOT NULL
), chosen AS (
    SELECT created_at AS until FROM asked ORDER BY listing_id LIMIT 1
)
SELECT listing_id, created_at, price
FROM series JOIN chosen ON created_at > until - INTERVAL 24 HOURS AND created_at < until
