-- Every lower-cased tag and its count.
SELECT lower(element) AS tag, count(*) AS occurrences
FROM (SELECT unnest(features) AS element FROM train_listings)
WHERE element IS NOT NULL
GROUP BY tag
