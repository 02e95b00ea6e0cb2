WITH members AS (
    SELECT 'trace' AS dataset, folder, trace_id AS id, to_json(row(*COLUMNS(* EXCLUDE (folder))))::VARCHAR AS content
    FROM job_trace
    UNION
    SELECT 'job_info', folder, job_id, to_json(row(*COLUMNS(* EXCLUDE (folder))))::VARCHAR FROM job_info
    UNION
    SELECT 'mon_jdls_parsed', folder, job_id, to_json(row(*COLUMNS(* EXCLUDE (folder))))::VARCHAR
    FROM mon_jdls_parsed
), folders AS (
    SELECT DISTINCT dataset, folder FROM members
), pairs AS (
    SELECT dataset, a.folder AS folder_a, b.folder AS folder_b
    FROM folders AS a JOIN folders AS b USING (dataset)
    WHERE a.folder < b.folder
), shared AS (
    SELECT dataset, a.folder AS folder_a, b.folder AS folder_b, id,
           CASE WHEN a.content = b.content THEN a.content END AS content
    FROM members AS a JOIN members AS b USING (dataset, id)
)
SELECT dataset, folder_a, folder_b, count(DISTINCT id) AS shared_ids, count(DISTINCT content) AS shared_rows
FROM pairs LEFT JOIN shared USING (dataset, folder_a, folder_b)
GROUP BY ALL
