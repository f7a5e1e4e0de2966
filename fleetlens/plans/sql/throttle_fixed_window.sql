-- Whether each hit is among the first five of its address and minute.
SELECT hit_id, ip, access_ts,
    row_number() OVER (PARTITION BY ip, date_trunc('minute', access_ts) ORDER BY access_ts, hit_id)
        <= 5 AS allowed
FROM web_log WHERE ip IS NOT NULL
