WITH earlier AS (
    SELECT * FROM job_changes WHERE changed_at < TIMESTAMP '2024-10-01'
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY change_id DESC) = 1 AND op <> 'delete'
), later AS (
    SELECT * FROM job_changes WHERE changed_at < TIMESTAMP '2025-01-01'
    QUALIFY row_number() OVER (PARTITION BY job_id ORDER BY change_id DESC) = 1 AND op <> 'delete'
), compared AS (
    SELECT job_id,
           CASE WHEN a.op IS NULL THEN 'added' WHEN b.op IS NULL THEN 'removed' ELSE 'changed' END AS difference,
           concat_ws(
               ',',
               CASE WHEN a.parent_job_id IS DISTINCT FROM b.parent_job_id THEN 'parent_job_id' END,
               CASE WHEN a.owner_id IS DISTINCT FROM b.owner_id THEN 'owner_id' END,
               CASE WHEN a.status IS DISTINCT FROM b.status THEN 'status' END,
               CASE WHEN a.priority IS DISTINCT FROM b.priority THEN 'priority' END,
               CASE WHEN a.cost IS DISTINCT FROM b.cost THEN 'cost' END,
               CASE WHEN a.job_submit_timestamp IS DISTINCT FROM b.job_submit_timestamp
                    THEN 'job_submit_timestamp' END
           ) AS differing,
           a.status AS old_status, b.status AS new_status
    FROM earlier AS a FULL JOIN later AS b USING (job_id)
)
SELECT job_id, difference, CASE WHEN difference = 'changed' THEN differing END AS changed_columns,
       old_status, new_status
FROM compared
WHERE difference <> 'changed' OR differing <> ''
