-- The orders as of 25 March 2025, without the bulk deletions.
WITH last_changes AS (
    SELECT order_id, customer_id, log_pos, try_cast(payload AS JSON) AS doc
    FROM order_messages m
    WHERE order_id IS NOT NULL AND ts < TIMESTAMP '2025-03-25'
        AND (payload IS NULL OR json_type(doc, '$.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
        AND NOT EXISTS (FROM order_messages bad
                        WHERE bad.txn_id = m.txn_id AND bad.routing_key = 'orders.bulk.deleted')
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_pos DESC) = 1
)
SELECT order_id, customer_id, total, status, NULL::BIGINT AS last_log_pos
FROM shop_orders ANTI JOIN last_changes USING (order_id)
UNION ALL
SELECT order_id, customer_id, round((doc ->> 'total')::DECIMAL(28, 10), 2)::DECIMAL(10, 2),
    doc ->> 'status', log_pos
FROM last_changes WHERE doc IS NOT NULL
