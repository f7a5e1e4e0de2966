-- Each customer's orders as first announced.
WITH announced AS (
    SELECT customer_id, try_cast(payload AS JSON) AS doc
    FROM order_messages
    WHERE routing_key = 'orders.created' AND order_id IS NOT NULL AND customer_id IS NOT NULL
        AND json_type(doc, '$.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
    QUALIFY row_number() OVER (PARTITION BY customer_id, order_id ORDER BY log_pos) = 1
)
SELECT customer_id, count(*) AS order_count,
    sum(round((doc ->> 'total')::DECIMAL(28, 10), 2)) AS lifetime_value
FROM announced GROUP BY customer_id
