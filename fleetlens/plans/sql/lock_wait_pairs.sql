-- Each waiting lock beside the lock that blocks it.
WITH locks AS (
    SELECT *, count(*) OVER (PARTITION BY server, poll_ts, tbl) AS table_locks
    FROM (SELECT DISTINCT server, poll_ts, conn_id, command, time_s,
              unnest(lock_rows, recursive := true)
          FROM session_polls)
    WHERE lock_id IS NOT NULL
)
SELECT w.server, w.poll_ts, w.conn_id AS waiting_conn, w.lock_id AS waiting_lock,
    b.conn_id AS blocking_conn, w.tbl, w.lock_mode AS waiting_mode, b.lock_mode AS blocking_mode,
    w.time_s AS waited_s, b.command AS blocking_command, w.table_locks
FROM locks w
JOIN locks b ON b.server = w.server AND b.poll_ts = w.poll_ts AND b.lock_id = w.waits_for
