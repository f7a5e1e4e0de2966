-- Each order's distinct tags and where each first appears.
SELECT order_id, lower(trim(piece, ' ')) AS tag, min(place)::INTEGER AS first_position
FROM shop_orders, unnest(string_split(tag_list, ',')) WITH ORDINALITY pieces(piece, place)
WHERE tag <> ''
GROUP BY ALL
