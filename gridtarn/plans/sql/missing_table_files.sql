WITH paths AS (
    SELECT *,
           CASE WHEN regexp_full_match(encoded, '(?s)([^%]|%[0-9A-Fa-f]{2})*')
                THEN coalesce(try(url_decode(encoded)), encoded) ELSE encoded END AS object_path
    FROM (SELECT *, regexp_replace(file_uri, '(?s)^.*?://', '') AS encoded FROM table_files)
), used AS (
    SELECT table_name, object_path, max(size_bytes) AS expected_bytes
    FROM paths
    WHERE removed_at IS NULL
    GROUP BY ALL
)
SELECT table_name, object_path, CASE WHEN size_bytes IS NULL THEN 'absent' ELSE 'wrong_size' END AS problem,
       expected_bytes, size_bytes AS found_bytes
FROM used LEFT JOIN store_listing USING (object_path)
WHERE size_bytes IS DISTINCT FROM expected_bytes
