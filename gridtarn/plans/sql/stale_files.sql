WITH paths AS (
    SELECT *,
           CASE WHEN regexp_full_match(encoded, '(?s)([^%]|%[0-9A-Fa-f]{2})*')
                THEN coalesce(try(url_decode(encoded)), encoded) ELSE encoded END AS object_path
    FROM (SELECT *, regexp_replace(file_uri, '(?s)^.*?://', '') AS encoded FROM table_files)
)
SELECT object_path, size_bytes, modified_at,
       CASE WHEN object_path IN (SELECT object_path FROM paths) THEN 'removed' ELSE 'never_used' END AS reason
FROM store_listing
WHERE modified_at < TIMESTAMP '2025-02-22'
  AND NOT contains('/' || object_path, '/_') AND NOT contains('/' || object_path, '/.')
  AND object_path NOT IN (
      SELECT object_path FROM paths WHERE removed_at IS NULL OR removed_at >= TIMESTAMP '2025-02-22'
  )
