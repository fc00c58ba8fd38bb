-- The hold-out log loss of each manager's class shares.
WITH labeled AS (
    SELECT *, list_position(['low', 'medium', 'high'], interest_level) - 1 AS label,
        md5('123:' || listing_id) < '33333333' AS is_holdout
    FROM train_listings
    WHERE interest_level IN ('low', 'medium', 'high')
), history AS (
    SELECT * FROM labeled WHERE NOT is_holdout
), managers AS (
    SELECT manager_id,
        avg((label = 0)::INTEGER) AS low, avg((label = 1)::INTEGER) AS medium, avg((label = 2)::INTEGER) AS high
    FROM history WHERE manager_id IS NOT NULL GROUP BY manager_id HAVING count(*) >= 10
), pool AS (
    SELECT avg((label = 0)::INTEGER) AS low, avg((label = 1)::INTEGER) AS medium, avg((label = 2)::INTEGER) AS high
    FROM history ANTI JOIN managers USING (manager_id)
), scored AS (
    SELECT listing_id, manager_id, price, label,
        coalesce(low, (SELECT low FROM pool), 1 / 3) AS low,
        coalesce(medium, (SELECT medium FROM pool), 1 / 3) AS medium,
        coalesce(high, (SELECT high FROM pool), 1 / 3) AS high
    FROM labeled LEFT JOIN managers USING (manager_id)
    WHERE is_holdout
)
SELECT count(*) AS row_count, count(*) FILTER (own < 1e-15) AS clipped_count, avg(-ln(greatest(own, 1e-15))) AS log_loss
FROM (SELECT [low, medium, high][label + 1] AS own FROM scored)
