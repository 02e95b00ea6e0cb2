WITH numbers AS (
    SELECT column_name, count(*) AS filled, count(DISTINCT value) AS distinct_count,
           min(value::DOUBLE) AS min_number, max(value::DOUBLE) AS max_number
    FROM (
        UNPIVOT (
            SELECT COLUMNS(* EXCLUDE (folder, site, host, status, props, cpu_time, received_at))::VARCHAR,
                   (cpu_time + 0.0)::VARCHAR AS cpu_time, epoch_us(received_at)::VARCHAR AS received_at
            FROM job_trace
        ) ON COLUMNS(*) INTO NAME column_name VALUE value
    )
    GROUP BY ALL
), texts AS (
    SELECT column_name, count(*) AS filled, count(DISTINCT value) AS distinct_count,
           min(value) AS min_text, max(value) AS max_text
    FROM (UNPIVOT (SELECT site, host, status, props FROM job_trace) ON COLUMNS(*) INTO NAME column_name VALUE value)
    GROUP BY ALL
), counted AS (
    SELECT column_name, (SELECT count(*) FROM job_trace) AS row_count
    FROM (DESCRIBE SELECT * EXCLUDE (folder) FROM job_trace)
)
SELECT column_name, row_count, row_count - coalesce(filled, 0) AS null_count,
       coalesce(distinct_count, 0) AS distinct_count, min_number, max_number, min_text, max_text
FROM counted LEFT JOIN (FROM numbers UNION ALL BY NAME FROM texts) USING (column_name)
