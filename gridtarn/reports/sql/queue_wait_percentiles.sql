WITH submissions AS (
    SELECT job_id, min(job_submit_timestamp) * 1000 AS submitted
    FROM job_info
    WHERE job_submit_timestamp BETWEEN 946684800 AND 4102444799
    GROUP BY ALL
), starts AS (
    SELECT job_id, site, startedtimestamp
    FROM job_trace
    WHERE startedtimestamp BETWEEN 946684800000 AND 4102444799999
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY startedtimestamp, site NULLS LAST) = 1
), per_site AS (
    SELECT site, count(*) AS jobs, list_sort(list(startedtimestamp - submitted)) AS waits
    FROM starts JOIN submissions USING (job_id)
    WHERE startedtimestamp >= submitted
    GROUP BY ALL
)
SELECT site, jobs, waits[(jobs * 50 + 99) // 100] AS p50_ms, waits[(jobs * 90 + 99) // 100] AS p90_ms,
       waits[(jobs * 99 + 99) // 100] AS p99_ms, waits[jobs] AS max_ms
FROM per_site
