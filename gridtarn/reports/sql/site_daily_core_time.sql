WITH attempts AS (
    SELECT DISTINCT trace_id, site, cores::BIGINT AS cores, startedtimestamp, finaltimestamp
    FROM job_trace
    WHERE site IS NOT NULL AND cores > 0 AND startedtimestamp < finaltimestamp
      AND startedtimestamp BETWEEN 946684800000 AND 4102444799999
      AND finaltimestamp BETWEEN 946684800000 AND 4102444799999
), days AS (
    SELECT *, unnest(range(startedtimestamp // 86400000 * 86400000, finaltimestamp, 86400000)) AS midnight
    FROM attempts
)
SELECT site, epoch_ms(midnight)::DATE AS day, count(*) AS attempts,
       sum(cores * (least(finaltimestamp, midnight + 86400000) - greatest(startedtimestamp, midnight)))::BIGINT
           AS core_ms,
       core_ms / 86400000 AS mean_cores
FROM days
GROUP BY site, day
