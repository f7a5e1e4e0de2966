-- The last message of each order that was not deleted.
SELECT order_id, log_pos, customer_id, payload
FROM order_messages WHERE order_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY log_pos DESC) = 1 AND payload IS NOT NULL
