-- A row per frequent manager and building, and a pooled row for each of the two keys.
WITH history AS (
    SELECT *, list_position(['low', 'medium', 'high'], interest_level) - 1 AS label FROM train_listings
), keyed AS (
    SELECT unnest(['manager_id', 'building_id']) AS key_column, unnest([manager_id, building_id]) AS key, price, label
    FROM history
), pooled AS (
    SELECT key_column, CASE WHEN count(price) OVER (PARTITION BY key_column, key) >= 10 THEN key END AS key_value,
        1 AS one, price, label
    FROM keyed
    UNION ALL BY NAME
    SELECT unnest(['manager_id', 'building_id']) AS key_column
)
SELECT key_column, key_value, count(one) AS row_count, count(price) AS price_count,
    avg(price) AS mean_price, avg(label) AS mean_label
FROM pooled
GROUP BY key_column, key_value
