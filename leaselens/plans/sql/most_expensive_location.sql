-- The position of the first listing at the highest price.
SELECT listing_id, latitude::FLOAT AS latitude, longitude::FLOAT AS longitude
FROM train_listings
WHERE price IS NOT NULL
ORDER BY price DESC, listing_id
LIMIT 1
