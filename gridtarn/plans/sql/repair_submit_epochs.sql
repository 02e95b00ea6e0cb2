WITH repaired AS (
    SELECT * EXCLUDE (folder) REPLACE (
        CASE WHEN job_submit_timestamp >= 946684800000 AND job_submit_timestamp < 4102444800000
             THEN job_submit_timestamp // 1000 ELSE job_submit_timestamp END AS job_submit_timestamp
    )
    FROM job_info
), stored AS (
    SELECT * EXCLUDE (moment), year(moment)::INTEGER AS year, month(moment)::INTEGER AS month
    FROM (
        SELECT *, try(make_timestamp(job_submit_timestamp * 1000000)) AS moment
        FROM (SELECT * FROM repaired)
    )
)
SELECT * FROM stored
