WITH per_month AS (
    SELECT date_trunc('month', epoch_ms(finaltimestamp))::DATE AS month_start, count(*) AS row_count,
           list_sort(list(floor(epoch(received_at - epoch_ms(finaltimestamp)))::BIGINT)) AS delays
    FROM job_trace
    WHERE received_at IS NOT NULL AND finaltimestamp BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
)
SELECT month_start, row_count,
       delays[(row_count * 50 + 99) // 100] AS p50_seconds, delays[(row_count * 95 + 99) // 100] AS p95_seconds,
       delays[(row_count * 99 + 99) // 100] AS p99_seconds, delays[row_count] AS max_seconds
FROM per_month
