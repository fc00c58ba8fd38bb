-- The export reads back as its input.
SELECT * FROM train_listings
