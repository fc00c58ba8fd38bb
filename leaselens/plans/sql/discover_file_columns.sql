-- The columns of the usable exports and the kinds of their values.
WITH usable AS (
    SELECT * FROM listing_files
    WHERE CASE WHEN json_valid(body)
        THEN json_type(body) = 'OBJECT' AND list_has_all(['OBJECT'], json_type(body, '$.*')) END
), file_columns AS (
    SELECT * EXCLUDE (body), unnest(json_keys(body)) AS name, unnest(json_extract(body, '$.*')) AS cells
    FROM usable
), types AS (
    SELECT name, unnest(json_type(cells, '$.*')) AS type FROM file_columns
), kinds AS (
    SELECT name, count(*) AS cell_count, count(*) FILTER (type = 'NULL') AS null_count,
        list(DISTINCT type) FILTER (type <> 'NULL') AS seen
    FROM types
    GROUP BY name
)
SELECT name AS column_name, file_count, coalesce(cell_count, 0) AS cell_count, coalesce(null_count, 0) AS null_count,
    CASE WHEN seen IS NULL THEN 'empty'
        WHEN list_has_all(['BIGINT', 'UBIGINT'], seen) THEN 'integer'
        WHEN list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE'], seen) THEN 'number'
        WHEN len(seen) > 1 THEN 'mixed'
        WHEN seen[1] = 'VARCHAR' THEN 'string'
        ELSE lower(seen[1]) END AS value_type
FROM (SELECT name, count(*) AS file_count FROM file_columns GROUP BY name)
LEFT JOIN kinds USING (name)
