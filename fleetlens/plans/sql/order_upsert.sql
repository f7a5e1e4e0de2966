-- The replica after merging the source into it under each conflict policy.
WITH merged AS (
    SELECT merge_mode, order_id,
        CASE WHEN i.order_id IS NULL THEN 'target' WHEN t.order_id IS NULL THEN 'incoming'
             ELSE 'both' END AS origin,
        if(origin = 'incoming' OR origin = 'both' AND merge_mode <> 'ignore', i, t) AS priced,
        if(origin = 'incoming' OR origin = 'both' AND merge_mode = 'replace', i, t) AS rest
    FROM shop_orders_replica t FULL JOIN shop_orders i USING (order_id),
        unnest(['ignore', 'replace', 'update']) modes(merge_mode)
)
SELECT merge_mode, order_id, origin, priced.total, priced.status, rest.updated_at, rest.email,
    rest.note
FROM merged
