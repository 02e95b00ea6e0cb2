WITH repaired AS (
    SELECT * EXCLUDE (folder) REPLACE (
        CASE WHEN finaltimestamp >= 946684800 AND finaltimestamp < 4102444800 THEN finaltimestamp * 1000
             WHEN finaltimestamp >= 946684800000000 AND finaltimestamp < 4102444800000000 THEN finaltimestamp // 1000
             ELSE finaltimestamp END AS finaltimestamp
    )
    FROM job_trace
)
SELECT * EXCLUDE (moment), year(moment)::INTEGER AS year, month(moment)::INTEGER AS month
FROM (SELECT *, try(make_timestamp((finaltimestamp // 1000) * 1000000)) AS moment FROM repaired)
