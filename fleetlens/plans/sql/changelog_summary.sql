-- Messages per partition and routing key, and the hours each partition retains.
SELECT partition_no, coalesce(routing_key, '') AS routing_key, count(*) AS messages,
    count(*) FILTER (payload IS NULL) AS tombstones,
    count(*) FILTER (ts > (SELECT max(ts) FROM order_messages) - INTERVAL 240 HOUR)
        AS recent_messages,
    epoch(max(max(ts)) OVER own - min(min(ts)) OVER own) / 3600 AS retained_hours
FROM (SELECT DISTINCT * FROM order_messages)
GROUP BY 1, 2
WINDOW own AS (PARTITION BY partition_no)
