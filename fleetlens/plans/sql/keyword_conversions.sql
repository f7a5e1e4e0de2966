-- Converting pages and viewed tabs per keyword and series.
WITH hits AS (
    SELECT * REPLACE (lower(trim(keyword, ' ')) AS keyword)
    FROM web_log WHERE log_type = 'search' AND trim(keyword, ' ') <> ''
), keywords AS (
    SELECT keyword, count(*) FILTER (status IN ('Hit', 'NotFound')) AS searches,
        count(*) FILTER (status = 'Link') AS link_clicks
    FROM hits GROUP BY keyword
)
SELECT h.keyword, h.series_code, searches, link_clicks,
    count(DISTINCT choice.referer_url) AS converting_urls,
    count(DISTINCT tab.tab_name) AS tabs_viewed
FROM hits h
JOIN keywords USING (keyword)
LEFT JOIN web_log choice ON choice.log_type = 'code_fix' AND choice.session_id = h.session_id
    AND choice.referer_url = h.url
LEFT JOIN web_log tab ON tab.log_type = 'detail_tab' AND tab.session_id = h.session_id
    AND tab.series_code = h.series_code
WHERE h.series_code <> ''
GROUP BY ALL
