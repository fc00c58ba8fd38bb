-- Summary statistics of the finite values of each numeric column.
WITH cells AS (
    SELECT unnest(['price', 'bedrooms', 'bathrooms', 'latitude', 'longitude']) AS column_name,
        unnest([price, bedrooms, bathrooms, latitude, longitude]) AS cell
    FROM (SELECT 1) LEFT JOIN train_listings ON true
), finite AS (
    SELECT column_name, CASE WHEN isfinite(cell) THEN cell END AS x FROM cells
)
SELECT column_name, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value
FROM finite
GROUP BY column_name
