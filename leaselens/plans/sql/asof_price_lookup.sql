-- The latest priced history listing at each unlabeled listing's time.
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
), known AS (
    SELECT * FROM series WHERE price IS NOT NULL QUALIFY listing_id = max(listing_id) OVER (PARTITION BY created_at)
)
SELECT t.listing_id, h.listing_id AS history_listing_id, h.created_at AS history_created_at, h.price AS history_price
FROM asked t ASOF LEFT JOIN known h ON t.created_at >= h.created_at
