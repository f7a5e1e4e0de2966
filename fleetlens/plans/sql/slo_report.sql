-- Availability and error budget per service and day.
WITH daily AS (
    SELECT service, start_ts::DATE AS report_date, count(*) AS requests,
        count(*) FILTER (status = 'ERROR') AS bad_requests
    FROM (SELECT DISTINCT * FROM trace_spans) WHERE service IS NOT NULL GROUP BY ALL
)
SELECT *,
    sum(requests - bad_requests) OVER rolling / sum(requests) OVER rolling AS rolling_sli,
    sum(requests - bad_requests) OVER monthly / sum(requests) OVER monthly AS month_sli,
    1000 * sum(bad_requests) OVER rolling / sum(requests) OVER rolling AS budget_used,
    1000 * sum(bad_requests) OVER rolling <= sum(requests) OVER rolling AS slo_met
FROM daily
WINDOW rolling AS (PARTITION BY service ORDER BY report_date RANGE INTERVAL 29 DAY PRECEDING),
    monthly AS (PARTITION BY service, date_trunc('month', report_date) ORDER BY report_date)
