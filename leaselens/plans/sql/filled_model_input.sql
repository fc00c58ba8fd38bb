-- Six measures per listing, with 0 for the missing ones.
WITH entries AS (
    SELECT listing_id, CASE WHEN isfinite(bathrooms) THEN bathrooms END AS baths,
        [baths, bedrooms, price, len(photos), price / nullif(bedrooms, 0), price / nullif(baths, 0)] AS raw
    FROM train_listings
)
SELECT listing_id, [coalesce(entry, 0) FOR entry IN raw] AS model_input, (6 - list_count(raw))::INTEGER AS filled_count
FROM entries
