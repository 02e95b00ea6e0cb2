SELECT * EXCLUDE (folder), count(*) OVER (PARTITION BY job_id) AS records
FROM job_info
QUALIFY 1 = row_number() OVER (
    PARTITION BY job_id
    ORDER BY last_update_timestamp DESC NULLS LAST, folder DESC, status DESC NULLS LAST,
             priority DESC NULLS LAST, cost DESC NULLS LAST, job_submit_timestamp DESC NULLS LAST,
             owner_id DESC NULLS LAST, parent_job_id DESC NULLS LAST
)
