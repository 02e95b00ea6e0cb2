SELECT site,
       CASE WHEN finaltimestamp BETWEEN 946684800000 AND 4102444799999 THEN epoch_ms(finaltimestamp)::DATE END AS day,
       count(*) AS row_count, count(*) FILTER (status <> 'DONE') AS failed_rows,
       coalesce(sum(wall_time) FILTER (wall_time > 0), 0)::BIGINT AS wall_seconds
FROM job_trace
GROUP BY ALL
