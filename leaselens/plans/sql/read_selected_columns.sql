-- Three columns of the exports that have all three.
WITH usable AS (
    SELECT * FROM listing_files
    WHERE CASE WHEN json_valid(body)
        THEN json_type(body) = 'OBJECT' AND list_has_all(['OBJECT'], json_type(body, '$.*'))
            AND list_has_all(json_keys(body), ['price', 'photos', 'listing_id']) END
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
)
SELECT file_id, row_key,
    any_value(whole) FILTER (name = 'price') AS price,
    any_value(texts) FILTER (name = 'photos') AS photos,
    any_value(whole) FILTER (name = 'listing_id') AS listing_id
FROM typed
WHERE name IN ('price', 'photos', 'listing_id')
GROUP BY file_id, row_key
