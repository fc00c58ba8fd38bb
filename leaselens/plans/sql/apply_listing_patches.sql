-- Every listing with the newest correction of each cell.
WITH latest AS (
    SELECT listing_id,
        last(manager_id ORDER BY patched_at, patch_id) FILTER (manager_id IS NOT NULL) AS manager_id,
        last(building_id ORDER BY patched_at, patch_id) FILTER (building_id IS NOT NULL) AS building_id,
        last(latitude ORDER BY patched_at, patch_id) FILTER (NOT isnan(latitude)) AS latitude,
        last(longitude ORDER BY patched_at, patch_id) FILTER (NOT isnan(longitude)) AS longitude,
        last(price ORDER BY patched_at, patch_id) FILTER (price IS NOT NULL) AS price,
        last(bedrooms ORDER BY patched_at, patch_id) FILTER (bedrooms IS NOT NULL) AS bedrooms,
        last(bathrooms ORDER BY patched_at, patch_id) FILTER (NOT isnan(bathrooms)) AS bathrooms,
        last(features ORDER BY patched_at, patch_id) FILTER (features IS NOT NULL) AS features
    FROM listing_patches
    GROUP BY listing_id
)
SELECT listing_id,
    coalesce(p.manager_id, t.manager_id) AS manager_id,
    coalesce(p.building_id, t.building_id) AS building_id,
    coalesce(p.latitude, t.latitude) AS latitude,
    coalesce(p.longitude, t.longitude) AS longitude,
    coalesce(p.price, t.price) AS price,
    coalesce(p.bedrooms, t.bedrooms) AS bedrooms,
    coalesce(p.bathrooms, t.bathrooms) AS bathrooms,
    created,
    coalesce(p.features, t.features) AS features,
    photos, street_address, description, interest_level
FROM train_listings t LEFT JOIN latest p USING (listing_id)
