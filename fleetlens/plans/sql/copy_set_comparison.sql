-- The sizes of the set operations on the two copies, per status.
WITH tagged AS (
    SELECT status, 'all' AS part FROM (FROM shop_orders UNION ALL FROM shop_orders_replica)
    UNION ALL SELECT status, 'union' FROM (FROM shop_orders UNION FROM shop_orders_replica)
    UNION ALL SELECT status, 'common' FROM (FROM shop_orders INTERSECT FROM shop_orders_replica)
    UNION ALL SELECT status, 'source' FROM (FROM shop_orders EXCEPT FROM shop_orders_replica)
    UNION ALL SELECT status, 'replica' FROM (FROM shop_orders_replica EXCEPT FROM shop_orders)
)
SELECT status,
    count(*) FILTER (part = 'all') AS union_all_rows,
    count(*) FILTER (part = 'union') AS union_rows,
    count(*) FILTER (part = 'common') AS common_rows,
    count(*) FILTER (part = 'source') AS source_only,
    count(*) FILTER (part = 'replica') AS replica_only,
    count(*) FILTER (part IN ('source', 'replica')) AS one_sided_rows
FROM tagged GROUP BY status
