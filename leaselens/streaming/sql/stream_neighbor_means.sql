-- The mean price of the feed's listings around each unlabeled listing.
WITH feed AS (
    SELECT DISTINCT ON (listing_id) * FROM listing_feed
)
SELECT t.listing_id, count(h.listing_id) AS neighbor_count, avg(h.price) AS mean_price
FROM test_listings t LEFT JOIN feed h
    ON abs(t.latitude - h.latitude) < 0.001 AND abs(t.longitude - h.longitude) < 0.001
    AND (t.latitude <> h.latitude OR t.longitude <> h.longitude)
GROUP BY t.listing_id
