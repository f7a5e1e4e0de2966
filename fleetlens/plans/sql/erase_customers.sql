-- The orders after overwriting the personal fields of erased customers.
SELECT order_id, customer_id, erased,
    if(erased, 'deleted-' || customer_id || '@deleted.invalid', email) AS email,
    if(erased, '[DELETED]', note) AS note,
    if(erased, NULL, attrs_json) AS attrs_json,
    total
FROM (
    SELECT *, EXISTS (FROM order_messages m WHERE m.routing_key = 'customers.erased'
                      AND m.customer_id = o.customer_id) AS erased
    FROM shop_orders o
)
