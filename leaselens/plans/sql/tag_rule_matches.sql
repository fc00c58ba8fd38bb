-- The sorted flags that the rules set for each listing.
WITH matched AS (
    SELECT listing_id, list_sort(list(DISTINCT flag_name)) AS flags
    FROM (SELECT listing_id, unnest(features) AS tag FROM train_listings)
    JOIN tag_rules ON tag <> '' AND regexp_matches(lower(tag), tag_regex)
    GROUP BY listing_id
)
SELECT listing_id, coalesce(flags, []) AS flags FROM train_listings LEFT JOIN matched USING (listing_id)
