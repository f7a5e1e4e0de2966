-- Cache hits and misses per instance and hour.
WITH steps AS (
    SELECT *, lag(reading) OVER (PARTITION BY instance, metric, label_set ORDER BY ts) AS before,
        if(reading < before, reading, reading - before) AS increase
    FROM (SELECT DISTINCT * FROM metric_samples
          WHERE metric IN ('cache_hits_total', 'cache_misses_total') AND isfinite(reading))
)
SELECT instance, date_trunc('hour', ts) AS hour_start,
    coalesce(sum(increase) FILTER (metric = 'cache_hits_total'), 0) AS hits,
    coalesce(sum(increase) FILTER (metric = 'cache_misses_total'), 0) AS misses,
    hits / nullif(hits + misses, 0) AS hit_ratio
FROM steps WHERE increase IS NOT NULL
GROUP BY instance, hour_start
