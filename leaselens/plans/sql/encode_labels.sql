-- The code and the class indicators of every labeled listing.
WITH labeled AS (
    SELECT *, list_position(['low', 'medium', 'high'], interest_level) - 1 AS label
    FROM train_listings
    WHERE interest_level IN ('low', 'medium', 'high')
)
SELECT listing_id, label,
    (label = 0)::INTEGER AS is_low, (label = 1)::INTEGER AS is_medium, (label = 2)::INTEGER AS is_high
FROM labeled
