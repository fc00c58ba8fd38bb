-- Raw measures, price ratios and the price curve.
SELECT listing_id,
    nullif(bathrooms, 'NaN') AS feature_bathrooms, bedrooms AS feature_bedrooms, price AS feature_price,
    price / nullif(bedrooms, 0) AS feature_price_bedroom_ratio,
    price / nullif(feature_bathrooms, 0) AS feature_price_bathrooms_ratio,
    price * feature_bathrooms ** 2 - price AS feature_price_curve
FROM train_listings
