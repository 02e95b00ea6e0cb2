WITH attempts AS (
    SELECT DISTINCT trace_id, site, cores::BIGINT AS cores, wall_time, epoch_ms(finaltimestamp) AS ended
    FROM job_trace
    WHERE site IS NOT NULL AND cores > 0 AND wall_time > 0
      AND finaltimestamp BETWEEN 946684800000 AND 4102444799999
), ratings AS (
    SELECT site, valid_from, arg_max(core_score, rating_id) AS core_score
    FROM site_ratings
    WHERE core_score IS NOT NULL
    GROUP BY ALL
)
SELECT attempts.site, year(ended)::INTEGER AS year, month(ended)::INTEGER AS month, count(*) AS attempts,
       count(*) FILTER (core_score IS NULL) AS unrated_attempts, sum(cores * wall_time)::BIGINT AS core_seconds,
       coalesce(sum(cores * wall_time * core_score), 0)::BIGINT AS work_units
FROM attempts ASOF LEFT JOIN ratings ON attempts.site = ratings.site AND ended >= valid_from
GROUP BY ALL
