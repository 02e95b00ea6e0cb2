WITH uses AS (
    SELECT DISTINCT job_id, package, strpos(package, '::') AS cut
    FROM (SELECT job_id, unnest(packages) AS package FROM mon_jdls_parsed)
    WHERE package IS NOT NULL
), traced AS (
    SELECT job_id, count(DISTINCT trace_id) AS tried, count(DISTINCT trace_id) FILTER (status <> 'DONE') AS failed
    FROM job_trace
    GROUP BY ALL
)
SELECT CASE WHEN cut = 0 THEN package ELSE left(package, cut - 1) END AS package_name,
       CASE WHEN cut > 0 THEN substr(package, cut + 2) END AS package_version,
       count(*) AS jobs, coalesce(sum(tried), 0)::BIGINT AS attempts,
       coalesce(sum(failed), 0)::BIGINT AS failed_attempts, sum(failed) / sum(tried) AS failure_rate
FROM uses LEFT JOIN traced USING (job_id)
GROUP BY ALL
