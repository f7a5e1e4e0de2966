-- Rows and amounts per order in the archive and in the kept tables.
WITH moving AS (
    SELECT o_orderkey FROM orders
    WHERE o_orderdate < TIMESTAMP '1998-01-01' AND o_orderkey < (SELECT max(o_orderkey) FROM orders)
    EXCEPT
    SELECT l_orderkey FROM lineitem WHERE l_linestatus = 'O'
), members(source_table, order_key, amount) AS (
    SELECT 'orders', o_orderkey, o_totalprice FROM orders
    UNION ALL
    SELECT 'lineitem', l_orderkey, l_extendedprice FROM lineitem
)
SELECT source_table, order_key,
    CASE WHEN order_key IN (FROM moving) THEN 'archive' ELSE 'kept' END AS destination,
    count(*) AS row_count, sum(amount) AS amount
FROM members
GROUP BY source_table, order_key
