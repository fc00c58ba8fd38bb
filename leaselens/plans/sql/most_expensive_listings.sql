-- Every listing at the highest price.
SELECT * FROM train_listings WHERE price = (SELECT max(price) FROM train_listings)
