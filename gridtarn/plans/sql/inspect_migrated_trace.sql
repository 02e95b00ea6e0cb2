WITH stored AS (
    SELECT * EXCLUDE (moment), year(moment)::INTEGER AS year, month(moment)::INTEGER AS month
    FROM (
        SELECT *, try(make_timestamp((finaltimestamp // 1000) * 1000000)) AS moment
        FROM (SELECT * EXCLUDE (folder) FROM job_trace)
    )
)
SELECT row_number() OVER ()::INTEGER AS position, column_name,
       CASE column_type WHEN 'INTEGER' THEN 'int' WHEN 'VARCHAR' THEN 'string'
                        WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
       (SELECT count(*) FROM stored) AS row_count,
       (SELECT least(count(*), 5) FROM stored)::INTEGER AS preview_rows
FROM (DESCRIBE SELECT * FROM stored)
