-- The 30 most frequent tags.
WITH vocabulary AS (
    SELECT lower(element) AS tag, count(*) AS occurrences
    FROM (SELECT unnest(features) AS element FROM train_listings)
    WHERE element IS NOT NULL
    GROUP BY tag
)
SELECT (row_number() OVER (ORDER BY occurrences DESC, tag))::INTEGER AS tag_rank, tag, occurrences
FROM vocabulary
QUALIFY tag_rank <= 30
