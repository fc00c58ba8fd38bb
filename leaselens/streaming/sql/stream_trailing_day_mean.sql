-- The feed's mean price over the day before each of its listings.
WITH feed AS (
    SELECT DISTINCT ON (listing_id) * FROM listing_feed
), timed AS (
    SELECT listing_id, price,
        CASE WHEN regexp_full_match(created, '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}')
            THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_at
    FROM feed
)
SELECT t.listing_id, count(h.price) AS price_count, avg(h.price) AS mean_price
FROM timed t LEFT JOIN timed h ON h.created_at > t.created_at - INTERVAL 24 HOURS AND h.created_at < t.created_at
GROUP BY t.listing_id
