-- The 30 features of every unlabeled listing, fitted on the training side.
WITH labeled AS (
    SELECT *, list_position(['low', 'medium', 'high'], interest_level) - 1 AS label,
        md5('123:' || listing_id) < '33333333' AS is_holdout
    FROM train_listings
    WHERE interest_level IN ('low', 'medium', 'high')
), history AS (
    SELECT * FROM labeled WHERE NOT is_holdout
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
), around AS (
    SELECT t.listing_id, avg(h.label) AS mean_label, avg(h.price) AS mean_price
    FROM test_listings t JOIN history h
        ON abs(t.latitude - h.latitude) < 0.001 AND abs(t.longitude - h.longitude) < 0.001
        AND (t.latitude <> h.latitude OR t.longitude <> h.longitude)
    GROUP BY t.listing_id
), times AS (
    SELECT listing_id,
        CASE WHEN regexp_full_match(created, '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}')
            THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_at
    FROM test_listings
)
SELECT listing_id,
    list_bool_or([regexp_matches(lower(tag), 'laundry') FOR tag IN features]) IS TRUE AS feature_laundry,
    list_bool_or([regexp_matches(lower(tag), 'prewar|pre-war') FOR tag IN features]) IS TRUE AS feature_prewar,
    list_bool_or([regexp_matches(lower(tag), '^cats* | cats* |^dogs* | dogs* |^pets*| pets* !no') FOR tag IN features])
        IS TRUE AS feature_petfriendly,
    list_bool_or([regexp_matches(lower(tag), 'no fee') FOR tag IN features]) IS TRUE AS feature_nofee,
    list_bool_or([regexp_matches(lower(tag), 'elevator') FOR tag IN features]) IS TRUE AS feature_elevator,
    list_bool_or([regexp_matches(lower(tag), 'wood') FOR tag IN features]) IS TRUE AS feature_woodenfloor,
    list_bool_or([regexp_matches(lower(tag), 'garden|patio') FOR tag IN features]) IS TRUE AS feature_gardenpatio,
    list_bool_or([regexp_matches(lower(tag), 'dishwasher') FOR tag IN features]) IS TRUE AS feature_dishwasher,
    list_bool_or([regexp_matches(lower(tag), 'fitness') FOR tag IN features]) IS TRUE AS feature_fitness,
    list_bool_or([regexp_matches(lower(tag), 'dining') FOR tag IN features]) IS TRUE AS feature_diningroom,
    list_bool_or([regexp_matches(lower(tag), 'pool') FOR tag IN features]) IS TRUE AS feature_pool,
    list_bool_or([regexp_matches(lower(tag), 'garage') FOR tag IN features]) IS TRUE AS feature_garage,
    list_bool_or([regexp_matches(lower(tag), 'doorman') FOR tag IN features]) IS TRUE AS feature_doorman,
    around.mean_label AS feature_interest_level_mean_nbr_chebyshev,
    around.mean_price AS feature_price_mean_nbr_chebyshev,
    nullif(bathrooms, 'NaN') AS feature_bathrooms, bedrooms AS feature_bedrooms, price AS feature_price,
    price - around.mean_price AS feature_price_diff,
    len(photos)::INTEGER AS feature_photos_len,
    coalesce(managers.mean_price, rare_managers.mean_price) AS feature_price_groupby_manager_id_mean_min_10,
    coalesce(managers.mean_label, rare_managers.mean_label) AS feature_interest_level_groupby_manager_id_mean_min_10,
    coalesce(buildings.mean_price, rare_buildings.mean_price) AS feature_price_groupby_building_id_mean_min_10,
    coalesce(buildings.mean_label, rare_buildings.mean_label) AS feature_interest_level_groupby_building_id_mean_min_10,
    price - feature_price_groupby_manager_id_mean_min_10 AS feature_mgr_price_diff,
    price - feature_price_groupby_building_id_mean_min_10 AS feature_building_price_diff,
    month(created_at)::INTEGER AS feature_time_month, day(created_at)::INTEGER AS feature_time_day,
    price / nullif(bedrooms, 0) AS feature_price_bedroom_ratio,
    price / nullif(feature_bathrooms, 0) AS feature_price_bathrooms_ratio
FROM test_listings
JOIN times USING (listing_id)
LEFT JOIN around USING (listing_id)
LEFT JOIN managers USING (manager_id)
LEFT JOIN buildings USING (building_id)
JOIN rare_managers ON true
JOIN rare_buildings ON true
