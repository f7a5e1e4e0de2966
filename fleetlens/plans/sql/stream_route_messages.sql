-- Each message in every queue that it goes to.
SELECT DISTINCT queue_name, log_pos, routing_key, order_id
FROM order_messages,
    (VALUES ('payments', routing_key = 'orders' OR routing_key ^@ 'orders.'),
            ('shipping', routing_key = 'orders.paid'), ('all-events', true), ('dead_letter', true))
        queues(queue_name, is_bound)
WHERE is_bound AND (queue_name = 'dead_letter') = (coalesce(failures, 0) >= 3)
