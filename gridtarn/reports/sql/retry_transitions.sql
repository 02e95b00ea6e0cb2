WITH attempts AS (
    SELECT job_id, trace_id, max(finaltimestamp) AS ended, max(status) AS status, max(site) AS site
    FROM job_trace
    WHERE job_id IS NOT NULL AND status IS NOT NULL AND site IS NOT NULL
      AND finaltimestamp BETWEEN 946684800000 AND 4102444799999
    GROUP BY ALL
), steps AS (
    SELECT job_id, lag(status) OVER in_order AS from_status, status AS to_status,
           site = lag(site) OVER in_order AS same_site, ended - lag(ended) OVER in_order AS gap
    FROM attempts
    WINDOW in_order AS (PARTITION BY job_id ORDER BY ended, trace_id)
)
SELECT from_status, to_status, same_site, count(*) AS transitions, count(DISTINCT job_id) AS jobs,
       avg(gap) AS mean_gap_ms
FROM steps
WHERE from_status IS NOT NULL
GROUP BY ALL
