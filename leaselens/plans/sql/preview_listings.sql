-- The five listings with the lowest ids.
SELECT * FROM train_listings ORDER BY listing_id LIMIT 5
