-- Class means over the labeled listings of the training exports.
WITH usable AS (
    SELECT * FROM listing_files
    WHERE CASE WHEN json_valid(body)
        THEN json_type(body) = 'OBJECT' AND list_has_all(['OBJECT'], json_type(body, '$.*')) END
), file_columns AS (
    SELECT * EXCLUDE (body), unnest(json_keys(body)) AS name, unnest(json_extract(body, '$.*')) AS cells
    FROM usable
), cells AS (
    SELECT * EXCLUDE (cells), unnest(json_keys(cells)) AS row_key, unnest(json_extract(cells, '$.*')) AS cell
    FROM file_columns
), typed AS (
    SELECT * EXCLUDE (cell),
        CASE WHEN json_type(cell) IN ('BIGINT', 'UBIGINT') THEN try_cast(cell AS BIGINT) END AS whole,
        CASE WHEN json_type(cell) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN try_cast(cell AS DOUBLE) END AS number,
        CASE WHEN json_type(cell) = 'VARCHAR' THEN cell ->> '$' END AS text,
        CASE WHEN json_type(cell) = 'ARRAY' AND list_has_all(['VARCHAR', 'NULL'], json_type(cell, '$[*]'))
            THEN from_json(cell, '["VARCHAR"]') END AS texts
    FROM cells
), listings AS (
    SELECT file_id, row_key,
        any_value(number) FILTER (name = 'bathrooms') AS bathrooms,
        any_value(whole) FILTER (name = 'bedrooms') AS bedrooms,
        any_value(number) FILTER (name = 'latitude') AS latitude,
        any_value(number) FILTER (name = 'longitude') AS longitude,
        any_value(whole) FILTER (name = 'price') AS price,
        any_value(text) FILTER (name = 'interest_level') AS interest_level
    FROM typed
    WHERE kind = 'train'
    GROUP BY file_id, row_key
), labeled AS (
    SELECT *, list_position(['low', 'medium', 'high'], interest_level) - 1 AS label
    FROM listings
    WHERE interest_level IN ('low', 'medium', 'high')
), around AS (
    SELECT t.file_id, t.row_key, avg(h.label) AS interest
    FROM labeled t JOIN labeled h ON abs(t.latitude - h.latitude) < 0.001 AND abs(t.longitude - h.longitude) < 0.001
    GROUP BY ALL
)
SELECT label, count(*) AS row_count, count(*) / (SELECT count(*) FROM labeled) AS share,
    avg(bathrooms) AS mean_bathrooms, avg(bedrooms) AS mean_bedrooms, avg(latitude) AS mean_latitude,
    avg(longitude) AS mean_longitude, avg(price) AS mean_price, avg(interest) AS mean_neighbor_interest
FROM labeled LEFT JOIN around USING (file_id, row_key)
GROUP BY label
