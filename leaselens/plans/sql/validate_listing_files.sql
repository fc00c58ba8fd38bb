-- The status of every export, and the measures of the usable ones.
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
), counted AS (
    SELECT file_id, count(DISTINCT row_key) AS row_keys, count(*) AS present,
        count(*) FILTER (name = 'interest_level' AND cell::VARCHAR IN ('"low"', '"medium"', '"high"')) AS known
    FROM cells
    GROUP BY file_id
), measured AS (
    SELECT file_id, len(json_keys(body)) AS column_count, coalesce(row_keys, 0) AS row_count,
        column_count * row_count - coalesce(present, 0) AS missing_cells,
        list_filter(
            ['bathrooms', 'bedrooms', 'building_id', 'created', 'features', 'interest_level', 'latitude',
                'listing_id', 'longitude', 'manager_id', 'photos', 'price'],
            lambda name: NOT list_contains(json_keys(body), name) AND (kind = 'train' OR name <> 'interest_level')
        ) AS missing_columns,
        CASE WHEN kind = 'train' THEN row_count - coalesce(known, 0) ELSE 0 END AS bad_labels
    FROM usable LEFT JOIN counted USING (file_id)
)
SELECT file_id,
    CASE WHEN body IS NULL THEN 'missing' WHEN NOT json_valid(body) THEN 'malformed'
        WHEN column_count IS NULL THEN 'wrong_shape' ELSE 'usable' END AS status,
    measured.* EXCLUDE (file_id)
FROM listing_files LEFT JOIN measured USING (file_id)
