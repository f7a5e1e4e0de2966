-- The orders per pair of nodes before and after the ring changes.
WITH ring AS (
    SELECT 'S' || n AS node, md5(node || '-' || p) AS point FROM range(7) a(n), range(3) b(p)
), placed AS (
    SELECT customer_id,
        (SELECT node FROM ring WHERE node <> 'S6'
         ORDER BY point <= md5(customer_id::VARCHAR), point LIMIT 1) AS old_node,
        (SELECT node FROM ring WHERE node <> 'S2'
         ORDER BY point <= md5(customer_id::VARCHAR), point LIMIT 1) AS new_node
    FROM shop_orders
)
SELECT old_node, new_node, count(*) AS order_count, count(DISTINCT customer_id) AS customers,
    count(*) / (SELECT count(*) FROM shop_orders) AS order_share, old_node <> new_node AS moved
FROM placed GROUP BY old_node, new_node
