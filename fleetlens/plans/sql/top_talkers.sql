-- The ten addresses with the most hits.
SELECT ip, (row_number() OVER (ORDER BY count(*) DESC, ip))::INTEGER AS talker_rank,
    count(*) AS hits, count(*) / sum(count(*)) OVER () AS hit_share,
    count(DISTINCT session_id) AS sessions
FROM web_log WHERE ip IS NOT NULL
GROUP BY ip
QUALIFY talker_rank <= 10
