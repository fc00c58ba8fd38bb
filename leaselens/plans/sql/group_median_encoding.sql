-- Manager and building medians for each unlabeled listing.
WITH managers AS (
    SELECT manager_id, median(price) AS middle
    FROM train_listings WHERE manager_id IS NOT NULL GROUP BY manager_id HAVING count(train_listings.price) >= 10
), rare_managers AS (
    SELECT median(price) AS middle FROM train_listings ANTI JOIN managers USING (manager_id)
), buildings AS (
    SELECT building_id, median(price) AS middle
    FROM train_listings WHERE building_id IS NOT NULL GROUP BY building_id HAVING count(train_listings.price) >= 10
)
SELECT listing_id,
    coalesce(managers.middle, (SELECT middle FROM rare_managers)) AS feature_price_groupby_manager_id_median_min_10,
    buildings.middle AS feature_price_groupby_building_id_median_min_10
FROM test_listings
LEFT JOIN managers USING (manager_id)
LEFT JOIN buildings USING (building_id)
