-- The neighborhood price under three distance measures, none of which is below either difference.
WITH gaps AS (
    SELECT t.listing_id, h.price, abs(t.latitude - h.latitude) AS a, abs(t.longitude - h.longitude) AS b
    FROM test_listings t JOIN train_listings h
        ON abs(t.latitude - h.latitude) < 0.001 AND abs(t.longitude - h.longitude) < 0.001
), asked AS (
    SELECT listing_id, unnest(['cityblock', 'euclidean', 'minkowski3']) AS metric FROM test_listings
), pairs AS (
    SELECT listing_id, price, unnest(['cityblock', 'euclidean', 'minkowski3']) AS metric,
        unnest([a + b, sqrt(a ** 2 + b ** 2), cbrt(a ** 3 + b ** 3)]) AS distance
    FROM gaps
)
SELECT listing_id, metric, count(distance) AS neighbor_count, avg(price) AS mean_price
FROM asked LEFT JOIN (SELECT * FROM pairs WHERE distance > 0 AND distance < 0.001) USING (listing_id, metric)
GROUP BY listing_id, metric
