-- Each order beside its customer's total, previous order and largest order.
SELECT o_orderkey, o_custkey, price,
    rank() OVER (own ORDER BY price DESC) AS price_rank,
    sum(price) OVER own AS customer_total,
    lag(price) OVER (own ORDER BY o_orderdate NULLS FIRST, o_orderkey) AS previous_price,
    first_value(o_orderkey) OVER (own ORDER BY price DESC, o_orderkey) AS largest_orderkey
FROM (SELECT *, o_totalprice::VARCHAR::DECIMAL(18, 2) AS price
      FROM orders WHERE o_custkey IS NOT NULL AND isfinite(o_totalprice))
WINDOW own AS (PARTITION BY o_custkey)
