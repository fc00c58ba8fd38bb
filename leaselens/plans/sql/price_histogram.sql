-- Listings per price bin.
SELECT bin::INTEGER AS bin, bin * 1000 AS lower_edge, bin * 1000 + 1000 AS upper_edge, count(price) AS listing_count
FROM range(10) bins(bin)
LEFT JOIN train_listings ON price BETWEEN 0 AND 10000 AND least(price // 1000, 9) = bin
GROUP BY bins.bin
