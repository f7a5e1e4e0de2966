-- The new orders above 1000.
SELECT DISTINCT log_pos, order_id, customer_id, ts, round(amount, 2)::DECIMAL(18, 2) AS total
FROM (SELECT *, try_cast(payload AS JSON) AS doc,
          try_cast(doc ->> 'total' AS DECIMAL(28, 10)) AS amount
      FROM order_messages)
WHERE routing_key = 'orders.created' AND amount > 1000
    AND json_type(doc, '$.total') IN ('UBIGINT', 'BIGINT', 'DOUBLE')
