-- The search clicks that led to each chosen product.
SELECT lower(trim(click.keyword, ' ')) AS keyword, coalesce(click.series_code, '') AS series_code,
    choice.product_code, count(DISTINCT click.hit_id) AS click_count,
    count(DISTINCT click.session_id) AS sessions
FROM web_log click JOIN web_log choice ON choice.session_id = click.session_id
WHERE click.log_type = 'search' AND click.status = 'Link' AND trim(click.keyword, ' ') <> ''
    AND choice.log_type = 'code_fix' AND choice.product_code IS NOT NULL
    AND (choice.series_code = click.series_code
         OR choice.referer_url = click.link_url
            AND EXISTS (FROM web_log tab WHERE tab.log_type = 'detail_tab'
                        AND tab.session_id = click.session_id AND tab.url = click.link_url))
GROUP BY 1, 2, 3
