-- Traffic and errors per instance and five minutes.
WITH steps AS (
    SELECT *, lag(reading) OVER (PARTITION BY instance, label_set ORDER BY ts) AS before,
        if(reading < before, reading, reading - before) AS increase
    FROM (SELECT DISTINCT * FROM metric_samples
          WHERE metric = 'http_requests_total' AND isfinite(reading))
)
SELECT instance, time_bucket(INTERVAL 5 MINUTE, ts) AS window_start, sum(increase) AS requests,
    coalesce(sum(increase) FILTER (contains(',' || label_set, ',status="5')), 0) AS errors,
    requests / 300 AS per_second, errors / nullif(requests, 0) AS error_ratio,
    count(*) FILTER (reading < before) AS resets
FROM steps WHERE increase IS NOT NULL
GROUP BY instance, window_start
