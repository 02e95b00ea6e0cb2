WITH attempts AS (
    SELECT DISTINCT job_id, trace_id, cores, wall_time
    FROM job_trace
    WHERE cores > 0 AND wall_time > 0
      AND finaltimestamp >= epoch_ms(TIMESTAMP '2024-01-01') AND finaltimestamp < epoch_ms(TIMESTAMP '2025-01-01')
)
SELECT executable, priority, count(DISTINCT job_id) AS jobs, sum(cores::BIGINT * wall_time) / 3600 AS core_hours
FROM attempts
JOIN (SELECT job_id, min(priority) AS priority FROM job_info GROUP BY ALL) USING (job_id)
LEFT JOIN (SELECT job_id, min(executable) AS executable FROM mon_jdls_parsed GROUP BY ALL) USING (job_id)
GROUP BY ALL
