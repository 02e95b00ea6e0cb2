WITH attempts AS (
    SELECT site, cores::BIGINT * wall_time AS used, epoch_ms(finaltimestamp) AS ended,
           bool_or(status <> 'DONE') AS failed
    FROM job_trace
    WHERE site IS NOT NULL AND cores > 0 AND wall_time > 0 AND finaltimestamp BETWEEN 946684800000 AND 4102444799999
    GROUP BY trace_id, site, cores, wall_time, finaltimestamp
)
SELECT site, year(ended)::INTEGER AS year, month(ended)::INTEGER AS month,
       count(*) FILTER (failed) AS failed_attempts,
       coalesce(sum(used) FILTER (failed), 0)::BIGINT AS lost_core_seconds,
       lost_core_seconds / sum(used) AS lost_share
FROM attempts
GROUP BY site, year, month
