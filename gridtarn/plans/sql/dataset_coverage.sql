SELECT traced.job_id IS NOT NULL AS in_trace, recorded.job_id IS NOT NULL AS in_info,
       described.job_id IS NOT NULL AS in_descriptions, count(*) AS jobs
FROM (SELECT DISTINCT job_id FROM job_trace WHERE job_id IS NOT NULL) AS traced
FULL JOIN (SELECT DISTINCT job_id FROM job_info) AS recorded USING (job_id)
FULL JOIN (SELECT DISTINCT job_id FROM mon_jdls_parsed) AS described USING (job_id)
GROUP BY ALL
