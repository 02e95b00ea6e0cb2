WITH daily AS (
    SELECT site, epoch_ms(finaltimestamp)::DATE AS day, count(*) AS row_count,
           count(*) FILTER (status <> 'DONE') AS failed_rows
    FROM job_trace
    WHERE site IS NOT NULL AND status IS NOT NULL AND finaltimestamp BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
)
SELECT *, (sum(row_count) OVER week)::BIGINT AS week_rows,
       sum(failed_rows) OVER week / sum(row_count) OVER week AS week_failure_rate
FROM daily
WINDOW week AS (PARTITION BY site ORDER BY day RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
