WITH attempts AS (
    SELECT DISTINCT trace_id, site, cores::BIGINT AS cores, startedtimestamp, finaltimestamp
    FROM job_trace
    WHERE site IS NOT NULL AND cores > 0 AND startedtimestamp < finaltimestamp
      AND startedtimestamp BETWEEN 946684800000 AND 4102444799999
      AND finaltimestamp BETWEEN 946684800000 AND 4102444799999
), steps AS (
    SELECT site, unnest([startedtimestamp, finaltimestamp]) AS instant, unnest([cores, -cores]) AS step FROM attempts
), levels AS (
    SELECT site, instant, sum(sum(step)) OVER in_order AS level, lead(instant) OVER in_order - instant AS lasts
    FROM steps
    GROUP BY site, instant
    WINDOW in_order AS (PARTITION BY site ORDER BY instant)
)
SELECT site, max(level)::BIGINT AS peak_cores, first(instant ORDER BY level DESC, instant) AS peak_at,
       sum(lasts) FILTER (level > 0)::BIGINT AS busy_ms
FROM levels
GROUP BY ALL
