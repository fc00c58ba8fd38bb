-- Hold-out coverage and squared error of the mean label, for each radius and each minimum group size.
WITH listings AS (
    SELECT *, list_position(['low', 'medium', 'high'], interest_level) - 1 AS label,
        md5('123:' || listing_id) < '33333333' AS is_holdout
    FROM train_listings
    WHERE label IS NOT NULL
), radii AS (
    SELECT 'neighbors' AS stage, unnest([0.0005, 0.001, 0.002, 0.005, 0.01]::DOUBLE[]) AS setting
), sizes AS (
    SELECT stage, unnest([1, 5, 10, 20, 50]::DOUBLE[]) AS setting FROM (VALUES ('manager_id'), ('building_id')) v(stage)
), keyed AS (
    SELECT label, price, is_holdout,
        unnest(['manager_id', 'building_id']) AS stage, unnest([manager_id, building_id]) AS key
    FROM listings
), tried AS (
    FROM keyed JOIN sizes USING (stage)
), frequent AS (
    SELECT stage, setting, key, avg(label) AS own
    FROM tried WHERE NOT is_holdout AND key IS NOT NULL GROUP BY ALL HAVING count(price) >= setting
), pools AS (
    SELECT stage, setting, avg(label) AS pooled
    FROM tried ANTI JOIN frequent USING (stage, setting, key) WHERE NOT is_holdout GROUP BY ALL
), estimates AS (
    SELECT t.stage, t.setting, t.label, avg(h.label) AS own, NULL AS pooled
    FROM (FROM listings, radii WHERE is_holdout) t LEFT JOIN (FROM listings WHERE NOT is_holdout) h
        ON abs(t.latitude - h.latitude) < setting AND abs(t.longitude - h.longitude) < setting
        AND (t.latitude <> h.latitude OR t.longitude <> h.longitude)
    GROUP BY t.stage, t.setting, t.listing_id, t.label
    UNION ALL
    SELECT stage, setting, label, own, pooled
    FROM tried LEFT JOIN frequent USING (stage, setting, key) LEFT JOIN pools USING (stage, setting)
    WHERE is_holdout
)
SELECT stage, setting, count(label) AS holdout_count, count(own) AS matched_count,
    avg((coalesce(own, pooled, (SELECT avg(label) FROM listings WHERE NOT is_holdout)) - label) ** 2)
        AS mean_squared_error
FROM (FROM radii UNION ALL FROM sizes) LEFT JOIN estimates USING (stage, setting)
GROUP BY stage, setting
