-- Sessions and their working time under each of five dimensions.
SELECT dimension, coalesce(value, '') AS dimension_value, count(*) AS sessions,
    count(*) FILTER (is_working) AS working,
    coalesce(sum(seconds) FILTER (is_working OR dimension = 'command'), 0)::BIGINT AS total_time_s,
    coalesce(max(seconds) FILTER (is_working OR dimension = 'command'), 0) AS max_time_s
FROM (SELECT DISTINCT *, command IS DISTINCT FROM 'Sleep' AS is_working,
          coalesce(time_s, 0) AS seconds
      FROM session_polls),
    (VALUES ('command', command), ('user_name', user_name), ('host', split_part(host, ':', 1)),
            ('db', db), ('state', state)) dimensions(dimension, value)
GROUP BY ALL
