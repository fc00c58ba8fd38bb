-- The tags that each pattern is found in.
WITH vocabulary AS (
    SELECT lower(element) AS tag, count(*) AS occurrences
    FROM (SELECT unnest(features) AS element FROM train_listings)
    WHERE element IS NOT NULL
    GROUP BY tag
)
SELECT tag_regex, tag, occurrences
FROM (SELECT tag_regex FROM tag_rules UNION SELECT 'doorman')
JOIN vocabulary ON regexp_matches(tag, tag_regex)
