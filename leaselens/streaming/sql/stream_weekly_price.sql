-- The feed's prices over the seven days up to each midnight.
WITH feed AS (
    SELECT DISTINCT ON (listing_id) * FROM listing_feed
), timed AS (
    SELECT listing_id, price,
        CASE WHEN regexp_full_match(created, '\d{4}(-\d\d?){2} \d\d?(:\d\d?){2}')
            THEN try_strptime(created, '%Y-%m-%d %H:%M:%S') END AS created_at
    FROM feed
    WHERE created_at IS NOT NULL
), midnights AS (
    SELECT DISTINCT date_trunc('day', created_at) + to_days(unnest(range(8))::INTEGER) AS period_end FROM timed
)
SELECT period_end, count(*) AS listing_count, count(price) AS price_count, avg(price) AS mean_price
FROM midnights JOIN timed ON created_at > period_end - INTERVAL 168 HOURS AND created_at <= period_end
GROUP BY period_end
