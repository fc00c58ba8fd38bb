-- Both listing tables, one after the other.
SELECT true AS is_stored, * FROM train_listings
UNION ALL BY NAME
SELECT false AS is_stored, * FROM test_listings
