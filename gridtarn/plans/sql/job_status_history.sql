WITH neighbours AS (
    SELECT *, lead(changed_at) OVER in_order AS next_at,
           lag(op) OVER in_order <> 'delete' AND lag(status) OVER in_order IS NOT DISTINCT FROM status AS goes_on
    FROM (SELECT DISTINCT job_id, change_id, op, changed_at, status FROM job_changes)
    WINDOW in_order AS (PARTITION BY job_id ORDER BY change_id)
), periods AS (
    SELECT *,
           max(change_id) FILTER (goes_on IS NOT TRUE) OVER (PARTITION BY job_id ORDER BY change_id) AS first_change_id
    FROM neighbours
    WHERE op <> 'delete'
)
SELECT job_id, first_change_id, status, first(changed_at ORDER BY change_id) AS valid_from,
       last(next_at ORDER BY change_id) AS valid_to, count(*) AS change_count
FROM periods
GROUP BY ALL
