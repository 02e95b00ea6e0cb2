WITH RECURSIVE links AS (
    SELECT job_id, CASE WHEN named IN (SELECT job_id FROM job_info) THEN named END AS parent
    FROM (SELECT job_id, min(parent_job_id) AS named FROM job_info GROUP BY job_id)
), ancestry AS (
    SELECT job_id AS descendant, parent AS ancestor FROM links WHERE parent IS NOT NULL
    UNION
    SELECT descendant, parent FROM ancestry JOIN links ON ancestor = job_id WHERE parent IS NOT NULL
), used AS (
    SELECT job_id, sum(cores::BIGINT * wall_time) AS core_seconds
    FROM (SELECT DISTINCT job_id, trace_id, cores, wall_time FROM job_trace WHERE cores > 0 AND wall_time > 0)
    GROUP BY ALL
)
SELECT ancestor AS job_id, count(*) AS descendants, coalesce(max(own.core_seconds), 0)::BIGINT AS own_core_seconds,
       own_core_seconds + coalesce(sum(below.core_seconds), 0)::BIGINT AS total_core_seconds
FROM ancestry
LEFT JOIN used AS own ON own.job_id = ancestor
LEFT JOIN used AS below ON below.job_id = descendant
WHERE descendant <> ancestor
GROUP BY ancestor
