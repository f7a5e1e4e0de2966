-- How much the recorded plans depend on each index they mention.
WITH steps AS (
    SELECT server, db, step.tbl,
        regexp_extract_all(coalesce(step.chosen_keys, ''), '[^,]+') AS chosen,
        regexp_extract_all(coalesce(step.possible_keys, ''), '[^,]+') AS possible
    FROM (SELECT DISTINCT * FROM query_events), unnest(plan_rows) plan(step)
    WHERE db IS NOT NULL AND step.tbl IS NOT NULL
)
SELECT server, db, tbl, idx,
    count(*) FILTER (idx IN chosen) AS times_chosen,
    count(*) FILTER (idx IN possible) AS times_possible,
    count(*) FILTER (idx IN chosen AND list_has_all(chosen, possible)) AS times_sole,
    CASE WHEN times_sole > 0 THEN 'required' WHEN times_chosen > 0 THEN 'replaceable'
         ELSE 'never_chosen' END AS role
FROM steps, unnest(list_distinct(chosen || possible)) mentioned(idx)
GROUP BY server, db, tbl, idx
