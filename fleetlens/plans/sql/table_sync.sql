-- The changes that make the replica equal to the source.
SELECT
    order_id,
    CASE WHEN r.order_id IS NULL THEN 'INSERT' WHEN s.order_id IS NULL THEN 'DELETE'
         ELSE 'UPDATE' END AS action,
    CASE WHEN action = 'UPDATE' THEN concat_ws(',',
        if(s.customer_id IS DISTINCT FROM r.customer_id, 'customer_id', NULL),
        if(s.total IS DISTINCT FROM r.total, 'total', NULL),
        if(s.status IS DISTINCT FROM r.status, 'status', NULL),
        if(s.created_at IS DISTINCT FROM r.created_at, 'created_at', NULL),
        if(s.updated_at IS DISTINCT FROM r.updated_at, 'updated_at', NULL),
        if(s.email IS DISTINCT FROM r.email, 'email', NULL),
        if(s.note IS DISTINCT FROM r.note, 'note', NULL),
        if(s.tag_list IS DISTINCT FROM r.tag_list, 'tag_list', NULL),
        if(s.attrs_json IS DISTINCT FROM r.attrs_json, 'attrs_json', NULL)
    ) END AS changed_columns,
    s.total,
    s.status
FROM shop_orders s FULL JOIN shop_orders_replica r USING (order_id)
WHERE s IS DISTINCT FROM r
