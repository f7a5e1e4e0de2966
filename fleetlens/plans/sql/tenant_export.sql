-- The largest customer's rows in both copies of the orders.
SELECT source_table, order_id, customer_id, total, status, created_at, note, attrs_json
FROM (SELECT 'shop_orders' AS source_table, * FROM shop_orders
      UNION ALL SELECT 'shop_orders_replica', * FROM shop_orders_replica)
WHERE customer_id = (SELECT customer_id FROM shop_orders GROUP BY customer_id
                     ORDER BY count(*) DESC, customer_id LIMIT 1)
