-- The number of rows that break each planned constraint.
SELECT *, violations = 0 AS passed FROM (
    SELECT 'line_key_unique' AS rule_name, count(*) AS checked,
        count(*) FILTER (sharing > 1 AND l_linenumber IS NOT NULL) AS violations
    FROM (SELECT *, count(*) OVER (PARTITION BY l_orderkey, l_linenumber) AS sharing FROM lineitem)
    UNION ALL
    SELECT 'order_customer_not_null', count(*), count(*) FILTER (o_custkey IS NULL) FROM orders
    UNION ALL
    SELECT 'balance_not_negative', count(*), count(*) FILTER (c_acctbal < 0) FROM customer
    UNION ALL
    SELECT 'line_order_exists', count(*),
        count(*) FILTER (NOT EXISTS (FROM orders WHERE o_orderkey = l_orderkey))
    FROM lineitem
    UNION ALL
    SELECT 'order_customer_exists', count(*),
        count(o_custkey) FILTER (NOT EXISTS (FROM customer WHERE c_custkey = o_custkey))
    FROM orders
    UNION ALL
    SELECT 'order_has_lines', count(*),
        count(*) FILTER (NOT EXISTS (FROM lineitem WHERE l_orderkey = o_orderkey))
    FROM orders
    UNION ALL
    SELECT 'customer_surely_idle', count(*),
        count(*) FILTER (c_custkey NOT IN (SELECT o_custkey FROM orders))
    FROM customer
)
