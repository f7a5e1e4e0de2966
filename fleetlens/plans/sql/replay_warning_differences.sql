-- The warning codes that only one run of a statement raised.
WITH warned AS (
    SELECT statement_id, run_name, list_sort(list_distinct(coalesce(warning_codes, []))) AS codes
    FROM replay_results WHERE error_code IS NULL
)
SELECT statement_id,
    list_filter(a.codes, lambda code: code NOT IN b.codes) AS gone_codes,
    list_filter(b.codes, lambda code: code NOT IN a.codes) AS new_codes
FROM warned a JOIN warned b USING (statement_id)
WHERE a.run_name = 'old' AND b.run_name = 'new' AND a.codes <> b.codes
