-- The price series with its gaps filled.
WITH series AS (
    SELECT listing_id, price,
        CASE WHEN regexp_full_match(created, '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}')
            THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_at
    FROM train_listings
    WHERE created_at IS NOT NULL
)
SELECT listing_id, created_at, price,
    last_value(price IGNORE NULLS) OVER (ORDER BY created_at, listing_id) AS filled_price
FROM series
