SELECT row_number() OVER (
           ORDER BY finaltimestamp DESC, trace_id DESC, job_id DESC NULLS LAST, site DESC NULLS LAST,
                    status DESC NULLS LAST
       )::INTEGER AS position,
       trace_id, job_id, site, status, finaltimestamp,
       strftime(epoch_ms(finaltimestamp), '%Y-%m-%d %H:%M:%S') AS final_time
FROM job_trace
WHERE finaltimestamp BETWEEN 946684800000 AND 4102444799999
QUALIFY position <= 10
