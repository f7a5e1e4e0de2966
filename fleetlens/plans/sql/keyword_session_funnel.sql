-- Searches and clicks per keyword and session.
SELECT lower(trim(keyword, ' ')) AS keyword, session_id,
    count(*) FILTER (status IN ('Hit', 'NotFound')) AS searches,
    count(*) FILTER (status = 'NotFound') AS not_found,
    count(*) FILTER (status = 'LinkCtg') AS category_clicks,
    count(*) FILTER (status = 'Link') AS link_clicks,
    link_clicks / nullif(searches, 0) AS click_rate
FROM web_log WHERE log_type = 'search' AND trim(keyword, ' ') <> '' AND session_id IS NOT NULL
GROUP BY 1, 2
