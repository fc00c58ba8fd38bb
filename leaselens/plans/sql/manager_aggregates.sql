-- Price and interest statistics per manager.
WITH history AS (
    SELECT *, list_position(['low', 'medium', 'high'], interest_level) - 1 AS label FROM train_listings
)
SELECT manager_id, count(price) AS price_count, coalesce(sum(price), 0)::BIGINT AS price_sum,
    avg(price) AS price_mean, min(price) AS price_min, max(price) AS price_max, median(price) AS price_median,
    stddev_samp(price) AS price_std, count(label) AS label_count, avg(label) AS label_mean
FROM history
WHERE manager_id IS NOT NULL
GROUP BY manager_id
