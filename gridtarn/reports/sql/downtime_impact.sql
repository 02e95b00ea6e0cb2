WITH attempts AS (
    SELECT *, epoch_ms(startedtimestamp) AS started, epoch_ms(finaltimestamp) AS ended
    FROM job_trace
    WHERE startedtimestamp < finaltimestamp
      AND startedtimestamp BETWEEN 946684800000 AND 4102444799999
      AND finaltimestamp BETWEEN 946684800000 AND 4102444799999
)
SELECT downtime_id, outage.site, count(DISTINCT trace_id) AS attempts,
       count(DISTINCT trace_id) FILTER (status <> 'DONE') AS failed_attempts, count(DISTINCT job_id) AS jobs
FROM site_downtimes AS outage
LEFT JOIN attempts
       ON attempts.site = outage.site AND starts_at < ended
      AND (ends_at IS NULL OR (ends_at > started AND ends_at > starts_at))
GROUP BY ALL
