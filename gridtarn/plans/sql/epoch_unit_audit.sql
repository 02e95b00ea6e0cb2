WITH epochs AS (
    SELECT 'trace' AS dataset, 'milliseconds' AS expected, folder, finaltimestamp AS epoch FROM job_trace
    UNION ALL
    SELECT 'job_info', 'seconds', folder, job_submit_timestamp FROM job_info
), labelled AS (
    SELECT *,
           CASE WHEN epoch IS NULL THEN 'missing'
                WHEN epoch >= 946684800 AND epoch < 4102444800 THEN 'seconds'
                WHEN epoch >= 946684800000 AND epoch < 4102444800000 THEN 'milliseconds'
                WHEN epoch >= 946684800000000 AND epoch < 4102444800000000 THEN 'microseconds'
                ELSE 'other' END AS apparent_unit
    FROM epochs
)
SELECT dataset, folder, apparent_unit, apparent_unit = expected AS as_expected,
       count(*) AS row_count, min(epoch) AS min_epoch, max(epoch) AS max_epoch
FROM labelled
GROUP BY ALL
