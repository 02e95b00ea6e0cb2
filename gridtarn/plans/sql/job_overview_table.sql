WITH recorded AS (
    SELECT job_id, min(owner_id) AS owner_id, min(job_submit_timestamp) AS job_submit_timestamp
    FROM job_info
    GROUP BY ALL
), described AS (
    SELECT job_id, min(executable) AS executable, max(requirements.memory_mb) AS memory_mb
    FROM mon_jdls_parsed
    GROUP BY ALL
), traced AS (
    SELECT job_id, count(DISTINCT trace_id) AS attempts,
           count(DISTINCT trace_id) FILTER (status <> 'DONE') AS failed_attempts,
           count(DISTINCT site) AS sites, max(max_rss_mb) AS max_rss_mb
    FROM job_trace
    WHERE job_id IS NOT NULL
    GROUP BY ALL
)
SELECT job_id, owner_id, job_submit_timestamp, executable, memory_mb, coalesce(attempts, 0) AS attempts,
       coalesce(failed_attempts, 0) AS failed_attempts, coalesce(sites, 0) AS sites, max_rss_mb
FROM recorded FULL JOIN described USING (job_id) FULL JOIN traced USING (job_id)
