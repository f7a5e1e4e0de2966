-- The indexes of queried tables that no plan chose.
WITH steps AS (
    SELECT server, db, unnest(plan_rows, recursive := true)
    FROM (SELECT DISTINCT * FROM query_events)
), defined AS (
    SELECT DISTINCT server, db, tbl, unnest(index_defs).idx AS idx FROM table_catalog
)
SELECT server, db, tbl, idx, count(*) AS table_accesses,
    count(*) FILTER (list_contains(string_split(possible_keys, ','), idx)) AS times_possible
FROM defined JOIN steps USING (server, db, tbl)
WHERE idx <> '_id_'
GROUP BY ALL
HAVING count(*) FILTER (list_contains(string_split(chosen_keys, ','), idx)) = 0
