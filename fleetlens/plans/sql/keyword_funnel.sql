-- Searches and clicks per keyword.
SELECT lower(trim(keyword, ' ')) AS keyword,
    count(*) FILTER (status IN ('Hit', 'NotFound')) AS searches,
    count(*) FILTER (status = 'NotFound') AS not_found,
    count(*) FILTER (status = 'LinkCtg') AS category_clicks,
    count(*) FILTER (status = 'Link') AS link_clicks,
    count(DISTINCT session_id) AS sessions,
    link_clicks / nullif(searches, 0) AS click_rate
FROM web_log WHERE log_type = 'search' AND trim(keyword, ' ') <> ''
GROUP BY 1
