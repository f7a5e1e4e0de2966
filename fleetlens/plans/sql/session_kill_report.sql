-- The sessions that the default kill policy matches.
SELECT server, poll_ts, conn_id, if(command = 'Query', 'busy', 'idle') AS reason, time_s,
    count(*) OVER class AS class_size,
    row_number() OVER (class ORDER BY time_s DESC, conn_id) = 1 AS kill_oldest,
    NOT kill_oldest AND class_size >= 3 AND max(time_s) OVER class > 90 AS kill_stampede
FROM (SELECT DISTINCT * FROM session_polls)
WHERE coalesce(user_name, '') NOT IN ('system user', 'backup')
    AND (command = 'Query' AND time_s >= 60 OR command = 'Sleep' AND time_s >= 300)
WINDOW class AS (PARTITION BY server, poll_ts, info)
