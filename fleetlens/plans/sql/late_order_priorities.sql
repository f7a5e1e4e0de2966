-- Orders with a late line, per quarter and priority.
SELECT date_trunc('quarter', o_orderdate)::DATE AS quarter_start, o_orderpriority,
    count(*) AS order_count
FROM orders
WHERE EXISTS (FROM lineitem
              WHERE l_orderkey = o_orderkey AND l_shipdate > o_orderdate + INTERVAL 90 DAY)
GROUP BY ALL
