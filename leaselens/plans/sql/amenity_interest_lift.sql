-- Mean interest with and without each amenity flag.
WITH labeled AS (
    SELECT *, list_position(['low', 'medium', 'high'], interest_level) - 1 AS label
    FROM train_listings
    WHERE interest_level IN ('low', 'medium', 'high')
), amenities(flag, pattern) AS (
    VALUES
        ('laundry', 'laundry'),
        ('prewar', 'prewar|pre-war'),
        ('petfriendly', '^cats* | cats* |^dogs* | dogs* |^pets*| pets* !no'),
        ('nofee', 'no fee'),
        ('elevator', 'elevator'),
        ('woodenfloor', 'wood'),
        ('gardenpatio', 'garden|patio'),
        ('dishwasher', 'dishwasher'),
        ('fitness', 'fitness'),
        ('diningroom', 'dining'),
        ('pool', 'pool'),
        ('garage', 'garage'),
        ('doorman', 'doorman')
), flagged AS (
    SELECT flag, label, list_bool_or([regexp_matches(lower(tag), pattern) FOR tag IN features]) IS TRUE AS is_set
    FROM amenities LEFT JOIN labeled ON true
)
SELECT flag, count(label) FILTER (is_set) AS with_count, count(label) FILTER (NOT is_set) AS without_count,
    avg(label) FILTER (is_set) AS with_mean, avg(label) FILTER (NOT is_set) AS without_mean,
    with_mean / nullif(without_mean, 0) AS lift
FROM flagged
GROUP BY flag
