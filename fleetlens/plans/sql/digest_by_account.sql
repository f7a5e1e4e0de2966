-- Each account's totals and share per measure.
SELECT user_name, measure, count(*) AS events, sum(value) AS total, min(value) AS "least",
    max(value) AS "greatest", avg(value) AS mean,
    total / nullif(sum(total) OVER (PARTITION BY measure), 0) AS share
FROM (SELECT DISTINCT * FROM query_events),
    (VALUES ('query_time', query_time), ('lock_time', lock_time), ('rows_sent', rows_sent),
            ('rows_examined', rows_examined)) measures(measure, value)
WHERE user_name IS NOT NULL AND isfinite(value)
GROUP BY user_name, measure
