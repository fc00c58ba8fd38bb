-- The mean price of nearby units of the same size.
SELECT t.listing_id, count(h.listing_id) AS comparable_count, avg(h.price) AS mean_price,
    t.price - avg(h.price) AS price_diff
FROM test_listings t LEFT JOIN train_listings h
    ON abs(t.latitude - h.latitude) < 0.001 AND abs(t.longitude - h.longitude) < 0.001
    AND abs(t.bedrooms - h.bedrooms) < 0.001 AND abs(t.bathrooms - h.bathrooms) < 0.001
    AND (t.latitude <> h.latitude OR t.longitude <> h.longitude OR t.bathrooms <> h.bathrooms)
GROUP BY t.listing_id, t.price
