-- Where each order goes, and the dump record of an archived one.
SELECT
    order_id,
    if(created_at < TIMESTAMP '2018-03-01' AND order_id < max(order_id) OVER (), 'archive', 'kept')
        AS destination,
    total,
    CASE WHEN destination = 'archive' THEN array_to_string(list_transform(
        [order_id::VARCHAR, customer_id::VARCHAR, total::VARCHAR, status,
         strftime(created_at, '%Y-%m-%d %H:%M:%S'), strftime(updated_at, '%Y-%m-%d %H:%M:%S'),
         email, note, tag_list, attrs_json],
        lambda cell: coalesce(
            replace(replace(replace(cell, '\', '\\'), chr(9), '\' || chr(9)),
                    chr(10), '\' || chr(10)),
            '\N')
    ), chr(9)) END AS dump_line
FROM shop_orders
