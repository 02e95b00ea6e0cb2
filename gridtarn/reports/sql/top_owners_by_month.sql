WITH attempts AS (
    SELECT DISTINCT trace_id, job_id, cores, wall_time, epoch_ms(finaltimestamp) AS ended
    FROM job_trace
    WHERE cores > 0 AND wall_time > 0 AND finaltimestamp BETWEEN 946684800000 AND 4102444799999
), used AS (
    SELECT year(ended)::INTEGER AS year, month(ended)::INTEGER AS month, owner_id,
           count(DISTINCT job_id) AS jobs, sum(cores::BIGINT * wall_time)::BIGINT AS core_seconds
    FROM attempts JOIN (SELECT job_id, min(owner_id) AS owner_id FROM job_info GROUP BY ALL) USING (job_id)
    WHERE owner_id IS NOT NULL
    GROUP BY ALL
)
SELECT year, month,
       row_number() OVER (PARTITION BY year, month ORDER BY core_seconds DESC, owner_id)::INTEGER AS position,
       owner_id, jobs, core_seconds, core_seconds / sum(core_seconds) OVER (PARTITION BY year, month) AS share
FROM used
QUALIFY position <= 10
