SELECT * EXCLUDE (folder) FROM job_trace
