-- Lengths and word counts.
SELECT listing_id,
    len(photos)::INTEGER AS feature_photos_len,
    len(features)::INTEGER AS feature_features_len,
    length(description)::INTEGER AS feature_description_len,
    len(regexp_extract_all(description, '[^ \t\r\n]+'))::INTEGER AS feature_description_words,
    len(regexp_extract_all(street_address, '[^ \t\r\n]+'))::INTEGER AS feature_street_address_words
FROM train_listings
