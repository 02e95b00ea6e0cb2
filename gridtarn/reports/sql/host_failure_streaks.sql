WITH attempts AS (
    SELECT host, trace_id, max(finaltimestamp) AS ended, bool_or(status <> 'DONE') AS failed
    FROM job_trace
    WHERE host IS NOT NULL AND status IS NOT NULL AND finaltimestamp BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
), runs AS (
    SELECT *,
           row_number() OVER (PARTITION BY host ORDER BY ended, trace_id)
           - row_number() OVER (PARTITION BY host, failed ORDER BY ended, trace_id) AS run
    FROM attempts
)
SELECT host, first(trace_id ORDER BY ended, trace_id) AS first_trace_id, count(*) AS failures,
       min(ended) AS first_final, max(ended) AS last_final
FROM runs
WHERE failed
GROUP BY host, run
HAVING failures >= 5
