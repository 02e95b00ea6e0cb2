WITH results AS (
    SELECT site, finaltimestamp AS since, bool_and(status = 'DONE') AS is_up,
           least(lead(finaltimestamp) OVER (PARTITION BY site ORDER BY finaltimestamp), since + 86400000) AS until
    FROM job_trace
    WHERE site IS NOT NULL AND status IS NOT NULL AND finaltimestamp BETWEEN 946684800000 AND 4102444799999
      AND job_id IN (SELECT job_id FROM mon_jdls_parsed WHERE executable = '/grid/bin/probe.sh')
    GROUP BY site, finaltimestamp
), outages AS (
    SELECT site, epoch_us(starts_at) // 1000 AS since, coalesce(epoch_us(ends_at) // 1000, 9e15::BIGINT) AS until
    FROM site_downtimes
), borders AS (
    SELECT site, unnest([since, until, epoch_ms(date_trunc('month', epoch_ms(until)))]) AS border FROM results
    UNION
    SELECT site, unnest([since, until]) FROM outages
), spans AS (
    SELECT b.site, border, length, is_up,
           EXISTS (FROM outages o WHERE o.site = b.site AND o.since <= border AND border < o.until) AS covered
    FROM (SELECT *, lead(border) OVER (PARTITION BY site ORDER BY border) - border AS length FROM borders) b
    JOIN results r ON r.site = b.site AND r.since <= border AND border < r.until
)
SELECT site, year(epoch_ms(border))::INT AS year, month(epoch_ms(border))::INT AS month,
       sum(if(is_up, length, 0))::BIGINT AS up_ms, sum(if(is_up, 0, length))::BIGINT AS down_ms,
       sum(if(covered AND NOT is_up, length, 0))::BIGINT AS excused_ms,
       up_ms / (up_ms + down_ms) AS availability, up_ms / nullif(up_ms + down_ms - excused_ms, 0) AS reliability
FROM spans
GROUP BY 1, 2, 3
