WITH per_trace AS (
    SELECT count(*) AS reports,
           concat_ws(
               ',',
               CASE WHEN count(DISTINCT [job_id]) > 1 THEN 'job_id' END,
               CASE WHEN count(DISTINCT [site]) > 1 THEN 'site' END,
               CASE WHEN count(DISTINCT [host]) > 1 THEN 'host' END,
               CASE WHEN count(DISTINCT [status]) > 1 THEN 'status' END,
               CASE WHEN count(DISTINCT [cores]) > 1 THEN 'cores' END,
               CASE WHEN count(DISTINCT [cpu_time]) > 1 THEN 'cpu_time' END,
               CASE WHEN count(DISTINCT [wall_time]) > 1 THEN 'wall_time' END,
               CASE WHEN count(DISTINCT [max_rss_mb]) > 1 THEN 'max_rss_mb' END,
               CASE WHEN count(DISTINCT [props]) > 1 THEN 'props' END,
               CASE WHEN count(DISTINCT [startedtimestamp]) > 1 THEN 'startedtimestamp' END,
               CASE WHEN count(DISTINCT [finaltimestamp]) > 1 THEN 'finaltimestamp' END
           ) AS changed_columns
    FROM job_trace
    GROUP BY trace_id
)
SELECT changed_columns, count(*) AS traces, sum(reports)::BIGINT AS row_count
FROM per_trace
WHERE changed_columns <> ''
GROUP BY ALL
