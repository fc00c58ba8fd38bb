-- Manager and building means for each unlabeled listing.
WITH history AS (
    SELECT *, list_position(['low', 'medium', 'high'], interest_level) - 1 AS label FROM train_listings
), managers AS (
    SELECT manager_id, avg(price) AS mean_price, avg(label) AS mean_label
    FROM history WHERE manager_id IS NOT NULL GROUP BY manager_id HAVING count(history.price) >= 10
), rare_managers AS (
    SELECT avg(price) AS mean_price, avg(label) AS mean_label FROM history ANTI JOIN managers USING (manager_id)
), buildings AS (
    SELECT building_id, avg(price) AS mean_price, avg(label) AS mean_label
    FROM history WHERE building_id IS NOT NULL GROUP BY building_id HAVING count(history.price) >= 10
), rare_buildings AS (
    SELECT avg(price) AS mean_price, avg(label) AS mean_label FROM history ANTI JOIN buildings USING (building_id)
)
SELECT listing_id,
    coalesce(managers.mean_price, rare_managers.mean_price) AS feature_price_groupby_manager_id_mean_min_10,
    coalesce(managers.mean_label, rare_managers.mean_label) AS feature_interest_level_groupby_manager_id_mean_min_10,
    coalesce(buildings.mean_price, rare_buildings.mean_price) AS feature_price_groupby_building_id_mean_min_10,
    coalesce(buildings.mean_label, rare_buildings.mean_label) AS feature_interest_level_groupby_building_id_mean_min_10,
    price - feature_price_groupby_manager_id_mean_min_10 AS feature_mgr_price_diff,
    price - feature_price_groupby_building_id_mean_min_10 AS feature_building_price_diff
FROM test_listings
LEFT JOIN managers USING (manager_id)
LEFT JOIN buildings USING (building_id)
JOIN rare_managers ON true
JOIN rare_buildings ON true
