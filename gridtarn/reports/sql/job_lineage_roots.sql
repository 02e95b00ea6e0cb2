WITH RECURSIVE links AS (
    SELECT job_id, CASE WHEN named IN (SELECT job_id FROM job_info) THEN named END AS parent
    FROM (SELECT job_id, min(parent_job_id) AS named FROM job_info GROUP BY job_id)
), rooted AS (
    SELECT job_id, job_id AS root_job_id, 0 AS depth FROM links WHERE parent IS NULL
    UNION ALL
    SELECT links.job_id, root_job_id, depth + 1 FROM links JOIN rooted ON links.parent = rooted.job_id
)
SELECT job_id, root_job_id, depth, root_job_id IS NULL AS reaches_cycle
FROM links LEFT JOIN rooted USING (job_id)
