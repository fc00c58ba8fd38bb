-- Each labeled, dated listing, described by the strictly earlier ones.
WITH listings AS (
    SELECT listing_id, manager_id, building_id, latitude, longitude, price,
        list_position(['low', 'medium', 'high'], interest_level) - 1 AS label,
        CASE WHEN regexp_full_match(created, '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}')
            THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_at
    FROM train_listings
    WHERE label IS NOT NULL AND created_at IS NOT NULL
), neighborhoods AS (
    SELECT t.listing_id, avg(h.label) AS neighbor_interest, avg(h.price) AS neighbor_price
    FROM listings t JOIN listings h
        ON h.created_at < t.created_at
        AND abs(t.latitude - h.latitude) < 0.001 AND abs(t.longitude - h.longitude) < 0.001
        AND (t.latitude <> h.latitude OR t.longitude <> h.longitude)
    GROUP BY t.listing_id
), keyed AS (
    SELECT listing_id, label, price, created_at,
        unnest(['manager', 'building']) AS kind, unnest([manager_id, building_id]) AS key
    FROM listings
), tenth_prices AS (
    SELECT kind, key, list(created_at ORDER BY created_at)[10] AS frequent_after
    FROM keyed WHERE price IS NOT NULL GROUP BY kind, key
), timed AS (
    SELECT keyed.*, coalesce(frequent_after, 'infinity') AS frequent_after
    FROM keyed LEFT JOIN tenth_prices USING (kind, key)
), encoded AS (
    SELECT t.listing_id, t.kind, avg(h.label) AS interest, avg(h.price) AS price
    FROM timed t JOIN timed h ON h.kind = t.kind AND h.created_at < t.created_at
    WHERE CASE WHEN t.frequent_after < t.created_at THEN h.key = t.key ELSE h.frequent_after >= t.created_at END
    GROUP BY t.listing_id, t.kind
)
SELECT t.listing_id, t.label, rank() OVER (ORDER BY t.created_at) - 1 AS history_count,
    neighbor_interest, neighbor_price, m.interest AS manager_interest, m.price AS manager_price,
    b.interest AS building_interest, b.price AS building_price
FROM listings t
LEFT JOIN neighborhoods USING (listing_id)
LEFT JOIN (FROM encoded WHERE kind = 'manager') m USING (listing_id)
LEFT JOIN (FROM encoded WHERE kind = 'building') b USING (listing_id)
