-- The mean price over seven rows of history and unlabeled listings together.
WITH series AS (
    SELECT listing_id, price,
        CASE WHEN regexp_full_match(created, '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}')
            THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_at
    FROM train_listings
    WHERE created_at IS NOT NULL
), asked AS (
    SELECT listing_id, price,
        CASE WHEN regexp_full_match(created, '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}')
            THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_at
    FROM test_listings
), together AS (
    SELECT *, false AS is_test FROM series UNION ALL SELECT *, true FROM asked
)
SELECT listing_id,
    CASE WHEN created_at IS NOT NULL THEN avg(coalesce(price, 0)) OVER frame END AS feature_price_rollup_7_days
FROM together
WINDOW frame AS (ORDER BY created_at NULLS LAST, is_test, listing_id ROWS 6 PRECEDING)
QUALIFY is_test
