-- The orders in the new schema, after all logged changes.
WITH last_changes AS (
    SELECT order_id, customer_id, try_cast(payload AS JSON) AS doc
    FROM order_messages
    WHERE order_id IS NOT NULL
        AND (payload IS NULL OR json_type(doc, '$.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE'))
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_pos DESC) = 1
), current_orders AS (
    SELECT order_id, customer_id, total, status, email
    FROM shop_orders ANTI JOIN last_changes USING (order_id)
    UNION ALL
    SELECT order_id, customer_id, (doc ->> 'total')::DECIMAL(28, 10), doc ->> 'status',
        doc ->> 'email'
    FROM last_changes WHERE doc IS NOT NULL
)
SELECT order_id, customer_id, round(total * 100)::BIGINT AS total_cents, status AS order_status,
    if(contains(email, '@'), lower(split_part(email, '@', -1)), 'unknown') AS email_domain
FROM current_orders
