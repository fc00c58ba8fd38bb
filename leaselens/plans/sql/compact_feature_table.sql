-- The 17 features of every labeled listing.
WITH labeled AS (
    SELECT *, list_position(['low', 'medium', 'high'], interest_level) - 1 AS label
    FROM train_listings
    WHERE interest_level IN ('low', 'medium', 'high')
), around AS (
    SELECT t.listing_id, avg(h.label) AS mean_label
    FROM labeled t JOIN labeled h ON abs(t.latitude - h.latitude) < 0.001 AND abs(t.longitude - h.longitude) < 0.001
    GROUP BY t.listing_id
)
SELECT listing_id, label,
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
    mean_label AS feature_interest_level_mean_nbr_chebyshev,
    nullif(bathrooms, 'NaN') AS feature_bathrooms, bedrooms AS feature_bedrooms, price AS feature_price
FROM labeled LEFT JOIN around USING (listing_id)
