-- Label means from the other two folds.
WITH labeled AS (
    SELECT *, list_position(['low', 'medium', 'high'], interest_level) - 1 AS label
    FROM train_listings
    WHERE interest_level IN ('low', 'medium', 'high')
), folded AS (
    SELECT *, ((listing_id % 3 + 3) % 3)::INTEGER AS fold FROM labeled
), history AS (
    SELECT * REPLACE (unnest([(fold + 1) % 3, (fold + 2) % 3]) AS fold) FROM folded
), managers AS (
    SELECT fold, manager_id, avg(label) AS interest
    FROM history WHERE manager_id IS NOT NULL GROUP BY fold, manager_id HAVING count(price) >= 10
), rare_managers AS (
    SELECT fold, avg(label) AS interest FROM history ANTI JOIN managers USING (fold, manager_id) GROUP BY fold
), buildings AS (
    SELECT fold, building_id, avg(label) AS interest
    FROM history WHERE building_id IS NOT NULL GROUP BY fold, building_id HAVING count(price) >= 10
), rare_buildings AS (
    SELECT fold, avg(label) AS interest FROM history ANTI JOIN buildings USING (fold, building_id) GROUP BY fold
), around AS (
    SELECT t.listing_id, avg(h.label) AS neighbor_interest
    FROM folded t JOIN folded h
        ON abs(t.latitude - h.latitude) < 0.001 AND abs(t.longitude - h.longitude) < 0.001
        AND (t.latitude <> h.latitude OR t.longitude <> h.longitude) AND t.fold <> h.fold
    GROUP BY t.listing_id
)
SELECT listing_id, fold, neighbor_interest,
    coalesce(managers.interest, rare_managers.interest) AS manager_interest,
    coalesce(buildings.interest, rare_buildings.interest) AS building_interest
FROM folded
LEFT JOIN around USING (listing_id)
LEFT JOIN managers USING (fold, manager_id) LEFT JOIN rare_managers USING (fold)
LEFT JOIN buildings USING (fold, building_id) LEFT JOIN rare_buildings USING (fold)
