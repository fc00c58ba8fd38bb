-- The listings of null managers and of managers with under ten prices.
SELECT listing_id, manager_id, price, interest_level
FROM train_listings
QUALIFY manager_id IS NULL OR count(price) OVER (PARTITION BY manager_id) < 10
