-- Price statistics of each unlabeled listing's street, neighborhood and prior day.
WITH listings AS (
    SELECT *, ltrim(street_address, '0123456789 ') AS street,
        CASE WHEN regexp_full_match(created, '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}')
            THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_at
    FROM (
        SELECT *, true AS is_history FROM train_listings
        UNION ALL BY NAME
        SELECT *, false AS is_history FROM test_listings
    )
), history AS (
    FROM listings WHERE is_history
), asked AS (
    FROM listings WHERE NOT is_history
), streets AS (
    SELECT street, [avg(price), median(price), stddev_pop(price)] AS own
    FROM history WHERE street IS NOT NULL GROUP BY street HAVING count(price) >= 10
), rare_streets AS (
    SELECT [avg(price), median(price), stddev_pop(price)] AS pooled FROM history ANTI JOIN streets USING (street)
), neighborhoods AS (
    SELECT t.listing_id, stddev_pop(h.price) AS neighbor_std
    FROM asked t JOIN history h
        ON abs(t.latitude - h.latitude) < 0.001 AND abs(t.longitude - h.longitude) < 0.001
        AND (t.latitude <> h.latitude OR t.longitude <> h.longitude)
    GROUP BY t.listing_id
), days AS (
    SELECT t.listing_id, stddev_pop(h.price) AS day_std
    FROM asked t JOIN history h ON h.created_at > t.created_at - INTERVAL 24 HOURS AND h.created_at < t.created_at
    GROUP BY t.listing_id
), described AS (
    SELECT *, coalesce(own, (SELECT pooled FROM rare_streets)) AS usual
    FROM asked
    LEFT JOIN streets USING (street)
    LEFT JOIN neighborhoods USING (listing_id)
    LEFT JOIN days USING (listing_id)
)
SELECT listing_id, street, usual[1] AS street_mean, usual[2] AS street_median, usual[3] AS street_std,
    neighbor_std, day_std, (price - usual[1]) / nullif(usual[3], 0) AS street_score
FROM described
