WITH stored AS (
    SELECT * EXCLUDE (moment), year(moment)::INTEGER AS year, month(moment)::INTEGER AS month
    FROM (
        SELECT *, try(make_timestamp((finaltimestamp // 1000) * 1000000)) AS moment
        FROM (SELECT * EXCLUDE (folder) FROM job_trace)
    )
)
SELECT year, month, count(*) AS row_count, min(finaltimestamp) AS first_final, max(finaltimestamp) AS last_final
FROM stored
GROUP BY ALL
