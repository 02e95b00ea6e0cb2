WITH deleted AS (
    SELECT job_id AS deleted_id FROM job_changes GROUP BY job_id HAVING arg_max(op, change_id) = 'delete'
), stored AS (
    SELECT 'trace' AS table_name, job_id FROM job_trace
    UNION ALL
    SELECT 'job_info', job_id FROM job_info
    UNION ALL
    SELECT 'mon_jdls_parsed', job_id FROM mon_jdls_parsed
)
SELECT names.table_name, count(stored.table_name) AS rows_before,
       count(stored.table_name) - count(deleted_id) AS rows_after, count(DISTINCT deleted_id) AS jobs_removed
FROM (VALUES ('trace'), ('job_info'), ('mon_jdls_parsed')) AS names (table_name)
LEFT JOIN stored ON stored.table_name = names.table_name
LEFT JOIN deleted ON job_id = deleted_id
GROUP BY ALL
