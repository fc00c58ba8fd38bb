-- Every close pair of an unlabeled and a history listing.
SELECT t.listing_id AS test_listing_id, h.listing_id AS train_listing_id,
    greatest(abs(t.latitude - h.latitude), abs(t.longitude - h.longitude)) AS distance
FROM test_listings t JOIN train_listings h
    ON abs(t.latitude - h.latitude) < 0.001 AND abs(t.longitude - h.longitude) < 0.001
    AND (t.latitude <> h.latitude OR t.longitude <> h.longitude)
