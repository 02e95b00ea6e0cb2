WITH lines AS (
    SELECT job_id, unnest(string_split(jdl, chr(10))) AS line FROM mon_jdls_parsed
), parts AS (
    SELECT job_id,
           regexp_extract(
               line, '^[ \t\r]*([A-Za-z][A-Za-z0-9_]*)[ \t\r]*=[ \t\r]*(.*?)[ \t\r]*;[ \t\r]*$', ['name', 'text']
           ) AS part
    FROM lines
)
SELECT DISTINCT job_id, lower(part.name) AS attribute,
       CASE WHEN part.text LIKE '"%"' THEN part.text[2:-2] ELSE part.text END AS attribute_value
FROM parts
WHERE part.name <> ''
