-- The statements whose run time changed notably.
WITH timed AS (
    SELECT statement_id, run_name, round(query_time * 1e6)::BIGINT AS us,
        least(length(us::VARCHAR) - 1, 7)::INTEGER AS bin
    FROM replay_results WHERE error_code IS NULL AND isfinite(query_time) AND query_time >= 0
)
SELECT statement_id, a.us AS old_us, b.us AS new_us, a.bin AS old_bin, b.bin AS new_bin,
    if(a.bin = b.bin, 'within_bin', 'different_bin') AS change_kind, b.us > a.us AS is_slower
FROM timed a JOIN timed b USING (statement_id)
WHERE a.run_name = 'old' AND b.run_name = 'new' AND a.us <> b.us
    AND (a.bin <> b.bin OR 100 * abs(a.us - b.us)
        >= least(a.us, b.us) * [500, 100, 100, 500, 50, 50, 20, 1][a.bin + 1])
