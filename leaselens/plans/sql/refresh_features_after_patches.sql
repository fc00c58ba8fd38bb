-- Price features from a fresh fit on the corrected history.
WITH latest AS (
    SELECT listing_id,
        last(manager_id ORDER BY patched_at, patch_id) FILTER (manager_id IS NOT NULL) AS manager_id,
        last(building_id ORDER BY patched_at, patch_id) FILTER (building_id IS NOT NULL) AS building_id,
        last(latitude ORDER BY patched_at, patch_id) FILTER (NOT isnan(latitude)) AS latitude,
        last(longitude ORDER BY patched_at, patch_id) FILTER (NOT isnan(longitude)) AS longitude,
        last(price ORDER BY patched_at, patch_id) FILTER (price IS NOT NULL) AS price
    FROM listing_patches
    GROUP BY listing_id
), history AS (
    SELECT listing_id,
        coalesce(p.manager_id, t.manager_id) AS manager_id,
        coalesce(p.building_id, t.building_id) AS building_id,
        coalesce(p.latitude, t.latitude) AS latitude,
        coalesce(p.longitude, t.longitude) AS longitude,
        coalesce(p.price, t.price) AS price
    FROM train_listings t LEFT JOIN latest p USING (listing_id)
), managers AS (
    SELECT manager_id, avg(price) AS mean_price
    FROM history WHERE manager_id IS NOT NULL GROUP BY manager_id HAVING count(history.price) >= 10
), rare_managers AS (
    SELECT avg(price) AS mean_price FROM history ANTI JOIN managers USING (manager_id)
), buildings AS (
    SELECT building_id, avg(price) AS mean_price
    FROM history WHERE building_id IS NOT NULL GROUP BY building_id HAVING count(history.price) >= 10
), rare_buildings AS (
    SELECT avg(price) AS mean_price FROM history ANTI JOIN buildings USING (building_id)
), around AS (
    SELECT t.listing_id, avg(h.price) AS neighbor_price
    FROM test_listings t JOIN history h
        ON abs(t.latitude - h.latitude) < 0.001 AND abs(t.longitude - h.longitude) < 0.001
        AND (t.latitude <> h.latitude OR t.longitude <> h.longitude)
    GROUP BY t.listing_id
)
SELECT listing_id, neighbor_price,
    coalesce(managers.mean_price, (SELECT mean_price FROM rare_managers)) AS manager_price,
    coalesce(buildings.mean_price, (SELECT mean_price FROM rare_buildings)) AS building_price
FROM test_listings
LEFT JOIN around USING (listing_id)
LEFT JOIN managers USING (manager_id)
LEFT JOIN buildings USING (building_id)
