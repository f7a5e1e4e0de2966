-- The minutes at which both windows of a rule burn the budget too fast.
WITH minutes AS (
    SELECT service, date_trunc('minute', start_ts) + INTERVAL 1 MINUTE AS evaluated_at,
        count(*) AS n, 1000 * count(*) FILTER (status = 'ERROR') AS bad
    FROM (SELECT DISTINCT * FROM trace_spans) WHERE service IS NOT NULL GROUP BY 1, 2
), burns AS (
    SELECT service, evaluated_at,
        sum(bad) OVER m5 / sum(n) OVER m5 AS burn_5m,
        sum(bad) OVER m30 / sum(n) OVER m30 AS burn_30m,
        sum(bad) OVER h1 / sum(n) OVER h1 AS burn_1h,
        sum(bad) OVER h6 / sum(n) OVER h6 AS burn_6h,
        sum(bad) OVER d3 / sum(n) OVER d3 AS burn_3d
    FROM minutes
    WINDOW m5 AS (PARTITION BY service ORDER BY evaluated_at RANGE INTERVAL 4 MINUTE PRECEDING),
        m30 AS (PARTITION BY service ORDER BY evaluated_at RANGE INTERVAL 29 MINUTE PRECEDING),
        h1 AS (PARTITION BY service ORDER BY evaluated_at RANGE INTERVAL 59 MINUTE PRECEDING),
        h6 AS (PARTITION BY service ORDER BY evaluated_at RANGE INTERVAL 359 MINUTE PRECEDING),
        d3 AS (PARTITION BY service ORDER BY evaluated_at RANGE INTERVAL 4319 MINUTE PRECEDING)
)
SELECT service, evaluated_at, severity, long_burn, short_burn
FROM burns,
    (VALUES ('page_now', burn_1h, burn_5m, 14.4), ('page', burn_6h, burn_30m, 6),
            ('ticket', burn_3d, burn_6h, 1)) rules(severity, long_burn, short_burn, factor)
WHERE long_burn > factor AND short_burn > factor
