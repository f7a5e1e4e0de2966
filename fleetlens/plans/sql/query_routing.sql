-- The load per server and proxy rule.
SELECT server,
    CASE WHEN arg ILIKE 'SELECT $$%' THEN 1
         WHEN split_part(arg, chr(10), 1) ILIKE 'SELECT % FOR UPDATE%' THEN 2
         WHEN split_part(arg, chr(10), 1) ILIKE 'SELECT % FROM products%' THEN 3
         WHEN arg ILIKE 'SELECT COUNT%' THEN 4
         WHEN arg ILIKE 'SELECT%' THEN 5
         ELSE 0 END AS rule_id,
    if(rule_id >= 3, 1, 0) AS hostgroup,
    CASE rule_id WHEN 3 THEN 30000 WHEN 4 THEN 5000 END AS cache_ttl_ms,
    count(*) AS calls,
    coalesce(sum(query_time) FILTER (isfinite(query_time)), 0) AS total_time
FROM (SELECT DISTINCT * FROM query_events) WHERE cmd = 'Query' AND arg IS NOT NULL
GROUP BY server, rule_id
