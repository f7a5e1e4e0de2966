-- Requests and errors per service and sliding five minutes.
SELECT service, date_trunc('minute', start_ts) - to_minutes(back) AS window_start,
    count(*) AS requests, count(*) FILTER (status = 'ERROR') AS bad_requests,
    bad_requests / requests AS error_ratio
FROM (SELECT DISTINCT * FROM trace_spans), range(5) offsets(back)
WHERE service IS NOT NULL
GROUP BY service, window_start
