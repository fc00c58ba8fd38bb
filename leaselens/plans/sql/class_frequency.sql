-- The size and share of each class.
WITH labeled AS (
    SELECT *, list_position(['low', 'medium', 'high'], interest_level) - 1 AS label
    FROM train_listings
    WHERE interest_level IN ('low', 'medium', 'high')
)
SELECT label, count(listing_id) AS listing_count, listing_count / nullif((SELECT count(*) FROM labeled), 0) AS share
FROM (VALUES (0), (1), (2)) classes(label) LEFT JOIN labeled USING (label)
GROUP BY label
