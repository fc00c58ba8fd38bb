-- Order-dependent measures of the history over the day before each unlabeled listing.
WITH series AS (
    SELECT listing_id, price, manager_id,
        CASE WHEN regexp_full_match(created, '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}')
            THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_at
    FROM train_listings
    WHERE created_at IS NOT NULL
), asked AS (
    SELECT listing_id,
        CASE WHEN regexp_full_match(created, '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}')
            THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_at
    FROM test_listings
), sequences AS (
    SELECT t.listing_id, h.price::HUGEINT AS price, h.manager_id, row_number() OVER in_order AS place,
        lag(h.price IGNORE NULLS) OVER in_order AS previous_price, max(h.price) OVER in_order AS peak_price
    FROM asked t LEFT JOIN series h ON h.created_at > t.created_at - INTERVAL 24 HOURS AND h.created_at < t.created_at
    WINDOW in_order AS (PARTITION BY t.listing_id ORDER BY h.created_at, h.listing_id)
)
SELECT listing_id, count(price) AS price_count, avg(abs(price - previous_price)) AS mean_price_step,
    max(peak_price - price)::BIGINT AS largest_price_drop, arg_max(manager_id, place) AS last_manager_id
FROM sequences
GROUP BY listing_id
