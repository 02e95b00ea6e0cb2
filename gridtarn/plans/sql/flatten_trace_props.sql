WITH parsed AS (
    SELECT *, CASE WHEN json_valid(props) THEN CASE WHEN json_type(props) = 'OBJECT' THEN props::JSON END END AS body
    FROM job_trace
)
SELECT trace_id,
       CASE WHEN props IS NULL THEN 'missing' WHEN body IS NULL THEN 'malformed' ELSE 'parsed' END AS props_state,
       CASE WHEN json_type(body, '$.exit_code') LIKE '%BIGINT'
            THEN try_cast(body ->> '$.exit_code' AS BIGINT) END AS exit_code,
       CASE WHEN json_type(body, '$.queue') = 'VARCHAR' THEN body ->> '$.queue' END AS queue_name,
       CASE WHEN json_type(body, '$.io.read_mb') LIKE '%BIGINT'
            THEN try_cast(body ->> '$.io.read_mb' AS BIGINT) END AS read_mb,
       CASE WHEN json_type(body, '$.io.write_mb') LIKE '%BIGINT'
            THEN try_cast(body ->> '$.io.write_mb' AS BIGINT) END AS write_mb,
       CASE WHEN json_type(body, '$.error') = 'VARCHAR' THEN body ->> '$.error' END AS error_text
FROM parsed
