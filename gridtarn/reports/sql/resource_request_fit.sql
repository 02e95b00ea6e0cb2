WITH asked AS (
    SELECT job_id, min(executable) AS executable, max(requirements.memory_mb) AS memory_mb,
           max(requirements.ttl_s) AS ttl_s
    FROM mon_jdls_parsed
    GROUP BY ALL
), used AS (
    SELECT job_id, max(max_rss_mb) AS rss, max(wall_time) AS wall FROM job_trace GROUP BY ALL
)
SELECT executable, count(*) AS jobs,
       count(*) FILTER (rss > memory_mb) AS over_memory, count(*) FILTER (wall > ttl_s) AS over_ttl,
       avg(rss / memory_mb) AS mean_memory_use, avg(wall / ttl_s) AS mean_ttl_use
FROM asked JOIN used USING (job_id)
WHERE memory_mb > 0 AND ttl_s > 0 AND rss > 0 AND wall > 0
GROUP BY ALL
