-- Every lower-cased tag of the feed and its count.
WITH feed AS (
    SELECT DISTINCT ON (listing_id) * FROM listing_feed
)
SELECT lower(element) AS tag, count(*) AS occurrences
FROM (SELECT unnest(features) AS element FROM feed)
WHERE element IS NOT NULL
GROUP BY tag
