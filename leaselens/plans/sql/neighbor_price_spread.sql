-- The spread of prices around each unlabeled listing.
SELECT t.listing_id, count(h.price) AS price_count, coalesce(sum(h.price), 0)::BIGINT AS price_sum,
    min(h.price) AS price_min, max(h.price) AS price_max, median(h.price) AS price_median,
    stddev_pop(h.price) AS price_std
FROM test_listings t LEFT JOIN train_listings h
    ON abs(t.latitude - h.latitude) < 0.001 AND abs(t.longitude - h.longitude) < 0.001
    AND (t.latitude <> h.latitude OR t.longitude <> h.longitude)
GROUP BY t.listing_id
