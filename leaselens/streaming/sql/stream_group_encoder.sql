-- The encoding of every manager once all listings have arrived.
WITH history AS (
    SELECT *, list_position(['low', 'medium', 'high'], interest_level) - 1 AS label FROM train_listings
), managers AS (
    SELECT manager_id, avg(price) AS mean_price, avg(label) AS mean_label
    FROM history WHERE manager_id IS NOT NULL GROUP BY manager_id HAVING count(history.price) >= 10
), rare_managers AS (
    SELECT avg(price) AS mean_price, avg(label) AS mean_label FROM history ANTI JOIN managers USING (manager_id)
), counted AS (
    SELECT manager_id, count(price) AS price_count FROM history WHERE manager_id IS NOT NULL GROUP BY manager_id
)
SELECT manager_id, price_count, price_count >= 10 AS is_frequent,
    coalesce(managers.mean_price, (SELECT mean_price FROM rare_managers)) AS encoded_price,
    coalesce(managers.mean_label, (SELECT mean_label FROM rare_managers)) AS encoded_label
FROM counted LEFT JOIN managers USING (manager_id)
