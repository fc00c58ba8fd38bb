-- Mean interest and price around each unlabeled listing.
WITH history AS (
    SELECT *, list_position(['low', 'medium', 'high'], interest_level) - 1 AS label FROM train_listings
)
SELECT t.listing_id, count(h.listing_id) AS neighbor_count,
    avg(h.label) AS feature_interest_level_mean_nbr_chebyshev,
    avg(h.price) AS feature_price_mean_nbr_chebyshev,
    t.price - avg(h.price) AS feature_price_diff
FROM test_listings t LEFT JOIN history h
    ON abs(t.latitude - h.latitude) < 0.001 AND abs(t.longitude - h.longitude) < 0.001
    AND (t.latitude <> h.latitude OR t.longitude <> h.longitude)
GROUP BY t.listing_id, t.price
