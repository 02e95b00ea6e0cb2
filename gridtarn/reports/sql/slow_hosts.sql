WITH attempts AS (
    SELECT DISTINCT trace_id, job_id, site, host, wall_time, executable
    FROM job_trace
    JOIN (SELECT job_id, min(executable) AS executable FROM mon_jdls_parsed GROUP BY job_id) USING (job_id)
    WHERE status = 'DONE' AND site IS NOT NULL AND host IS NOT NULL AND wall_time > 0 AND executable IS NOT NULL
), slowdowns AS (
    SELECT site, host, wall_time / quantile_disc(wall_time, 0.5) OVER (PARTITION BY site, executable) AS slowdown
    FROM attempts
)
SELECT site, host, count(*) AS attempts, quantile_disc(slowdown, 0.5) AS median_slowdown,
       count(*) >= 20 AND median_slowdown >= 1.25 AS is_slow
FROM slowdowns
GROUP BY site, host
