WITH parsed AS (
    SELECT *, CASE WHEN json_valid(props) THEN CASE WHEN json_type(props) = 'OBJECT' THEN props::JSON END END AS body
    FROM job_trace
), errors AS (
    SELECT *, regexp_replace(split_part(body ->> '$.error', chr(10), 1), '[0-9]+', '#', 'g') AS signature
    FROM parsed
    WHERE json_type(body, '$.error') = 'VARCHAR'
), top_sites AS (
    SELECT signature, site AS top_site
    FROM errors
    WHERE site IS NOT NULL
    GROUP BY signature, site
    QUALIFY row_number() OVER (PARTITION BY signature ORDER BY count(DISTINCT trace_id) DESC, site) = 1
)
SELECT signature, count(DISTINCT trace_id) AS attempts, count(DISTINCT job_id) AS jobs,
       count(DISTINCT site) AS sites, top_site
FROM errors LEFT JOIN top_sites USING (signature)
GROUP BY ALL
