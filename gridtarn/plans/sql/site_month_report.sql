SELECT site, status, count(*) AS row_count, count(DISTINCT job_id) AS jobs,
       coalesce(sum(wall_time) FILTER (wall_time > 0), 0)::BIGINT AS wall_seconds, max(max_rss_mb) AS max_rss_mb
FROM job_trace
WHERE finaltimestamp >= epoch_ms(TIMESTAMP '2024-09-01') AND finaltimestamp < epoch_ms(TIMESTAMP '2024-10-01')
GROUP BY ALL
