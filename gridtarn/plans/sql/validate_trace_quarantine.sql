WITH checked AS (
    SELECT *,
           concat_ws(
               ',',
               CASE WHEN job_id IS NULL THEN 'no_job' END,
               CASE WHEN finaltimestamp BETWEEN 946684800000 AND 4102444799999 THEN NULL ELSE 'bad_time' END,
               CASE WHEN finaltimestamp < startedtimestamp THEN 'ends_before_start' END,
               CASE WHEN cpu_time < 0 OR wall_time < 0 THEN 'negative_usage' END,
               CASE WHEN site IN (SELECT site FROM grid_sites) THEN NULL ELSE 'unknown_site' END
           ) AS reasons
    FROM job_trace
)
SELECT * FROM checked WHERE reasons <> ''
