WITH paths AS (
    SELECT *,
           CASE WHEN regexp_full_match(encoded, '(?s)([^%]|%[0-9A-Fa-f]{2})*')
                THEN coalesce(try(url_decode(encoded)), encoded) ELSE encoded END AS object_path
    FROM (SELECT *, regexp_replace(file_uri, '(?s)^.*?://', '') AS encoded FROM table_files)
), used AS (
    SELECT table_name, object_path, max(size_bytes) AS size_bytes FROM paths WHERE removed_at IS NULL GROUP BY ALL
)
SELECT table_name, regexp_replace(object_path, '/?[^/]*$', '') AS directory,
       count(*) AS file_count, sum(size_bytes)::BIGINT AS total_bytes,
       greatest(ceil(total_bytes / 536870912), 1)::BIGINT AS needed_files,
       greatest(file_count - needed_files, 0) AS surplus_files
FROM used
GROUP BY table_name, directory
