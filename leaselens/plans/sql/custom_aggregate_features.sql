-- Trimmed mean prices of neighborhoods, managers and the rare pool. Nulls sort last.
WITH managers AS (
    SELECT manager_id,
        list_avg(list_sort(list(price))[count(price) // 10 + 1 : count(price) - count(price) // 10]) AS trimmed
    FROM train_listings WHERE manager_id IS NOT NULL GROUP BY manager_id HAVING count(train_listings.price) >= 10
), rare_managers AS (
    SELECT list_avg(list_sort(list(price))[count(price) // 10 + 1 : count(price) - count(price) // 10]) AS trimmed
    FROM train_listings ANTI JOIN managers USING (manager_id)
), around AS (
    SELECT t.listing_id,
        list_avg(list_sort(list(h.price))[count(h.price) // 10 + 1 : count(h.price) - count(h.price) // 10]) AS trimmed
    FROM test_listings t JOIN train_listings h
        ON abs(t.latitude - h.latitude) < 0.001 AND abs(t.longitude - h.longitude) < 0.001
        AND (t.latitude <> h.latitude OR t.longitude <> h.longitude)
    GROUP BY t.listing_id
)
SELECT listing_id, around.trimmed AS neighbor_trimmed_price,
    coalesce(managers.trimmed, (SELECT trimmed FROM rare_managers)) AS manager_trimmed_price
FROM test_listings LEFT JOIN around USING (listing_id) LEFT JOIN managers USING (manager_id)
