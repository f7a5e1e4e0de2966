-- The exponential growth of each disk and the days until it is full.
WITH positive AS (
    SELECT DISTINCT * FROM metric_samples WHERE isfinite(reading) AND reading > 0
), fits AS (
    SELECT instance, label_set, count(*) AS samples, regr_intercept(ln(reading), t) AS a,
        regr_slope(ln(reading), t) AS b
    FROM (SELECT *, epoch(ts - max(ts) OVER (PARTITION BY instance, label_set)) / 86400 AS t
          FROM positive WHERE metric = 'disk_used_bytes')
    GROUP BY ALL HAVING samples >= 3
), sizes AS (
    SELECT instance, label_set, arg_max(reading, ts) AS limit_bytes
    FROM positive WHERE metric = 'disk_size_bytes' GROUP BY ALL
)
SELECT instance, label_set, samples, exp(a) AS fitted_bytes, exp(30 * b) AS monthly_growth,
    limit_bytes,
    CASE WHEN fitted_bytes >= limit_bytes THEN 0 WHEN b > 0.000001 THEN (ln(limit_bytes) - a) / b
    END AS days_to_limit
FROM fits LEFT JOIN sizes USING (instance, label_set)
