-- Mean interest and price within 100 meters, by the haversine formula.
WITH history AS (
    SELECT *, list_position(['low', 'medium', 'high'], interest_level) - 1 AS label FROM train_listings
    WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), asked AS (
    SELECT * FROM test_listings WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
), pairs AS (
    SELECT t.listing_id, h.listing_id AS neighbor_id, h.label, h.price
    FROM asked t JOIN history h
        ON abs(t.latitude - h.latitude) < 0.01 AND (t.latitude <> h.latitude OR t.longitude <> h.longitude)
    WHERE 2 * 6371000 * asin(least(1, sqrt(
        sin(radians(t.latitude - h.latitude) / 2) ** 2
        + cos(radians(t.latitude)) * cos(radians(h.latitude)) * sin(radians(t.longitude - h.longitude) / 2) ** 2
    ))) < 100
)
SELECT listing_id, count(neighbor_id) AS neighbor_count, avg(label) AS mean_label, avg(pairs.price) AS mean_price
FROM test_listings LEFT JOIN pairs USING (listing_id)
GROUP BY listing_id
