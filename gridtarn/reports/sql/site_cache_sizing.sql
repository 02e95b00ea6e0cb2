WITH reads AS (
    SELECT site, file, keep_days, started, keep_days * 86400000::BIGINT AS keep_ms,
           lag(started) OVER own AS earlier, lead(started) OVER own AS later
    FROM (SELECT DISTINCT trace_id, job_id, site, startedtimestamp AS started FROM job_trace)
    JOIN (SELECT DISTINCT job_id, unnest(input_files) AS file FROM mon_jdls_parsed) USING (job_id),
    (VALUES (1), (7), (30)) AS retentions(keep_days)
    WHERE site IS NOT NULL AND file IS NOT NULL AND started BETWEEN 946684800000 AND 4102444799999
    WINDOW own AS (PARTITION BY site, file, keep_days ORDER BY started, trace_id, job_id)
), steps AS (
    SELECT site, keep_days, started AS moment, 1 AS step
    FROM reads WHERE earlier IS NULL OR started - earlier >= keep_ms
    UNION ALL
    SELECT site, keep_days, started + keep_ms, -1 FROM reads WHERE later IS NULL OR later - started >= keep_ms
), peaks AS (
    SELECT site, keep_days, max(held)::BIGINT AS peak_files
    FROM (SELECT *, sum(step) OVER (PARTITION BY site, keep_days ORDER BY moment) AS held FROM steps)
    GROUP BY site, keep_days
)
SELECT site, keep_days, count(*) AS file_reads, count(*) FILTER (started - earlier < keep_ms) AS hits,
       hits / file_reads AS hit_rate, peak_files
FROM reads JOIN peaks USING (site, keep_days)
GROUP BY site, keep_days, peak_files
