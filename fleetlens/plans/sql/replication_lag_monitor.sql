-- The lag behind each heartbeat and its moving means.
SELECT instance, label_set, ts, lag_s,
    sum(lag_s) OVER (series ROWS 59 PRECEDING) / 60 AS mean_1m,
    sum(lag_s) OVER (series ROWS 299 PRECEDING) / 300 AS mean_5m,
    sum(lag_s) OVER (series ROWS 899 PRECEDING) / 900 AS mean_15m
FROM (SELECT DISTINCT *, greatest(round(epoch(ts) - reading - 0.5, 3), 0) AS lag_s
      FROM metric_samples WHERE metric = 'heartbeat_timestamp_seconds' AND isfinite(reading))
WINDOW series AS (PARTITION BY instance, label_set ORDER BY ts)
