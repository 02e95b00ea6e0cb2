SELECT ['site', 'region', NULL, 'total'][grouping(grid_region, site) + 1] AS grain, grid_region, site,
       count(*) AS row_count, sum(cpu_time) AS cpu_seconds, sum(cores::BIGINT * wall_time)::BIGINT AS core_seconds,
       cpu_seconds / core_seconds AS efficiency
FROM job_trace LEFT JOIN grid_sites USING (site)
WHERE cores > 0 AND wall_time > 0 AND isfinite(cpu_time) AND cpu_time >= 0
GROUP BY ROLLUP (grid_region, site)
HAVING row_count > 0
