-- Orders, lines and value per known or unknown customer.
WITH totals AS (
    SELECT coalesce(c_custkey, o_custkey) AS custkey, c_custkey IS NOT NULL AS is_known, c_name,
        count(o_orderkey) AS order_count,
        sum((SELECT count(*) FROM lineitem WHERE l_orderkey = o_orderkey))::BIGINT AS line_count,
        coalesce(sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(28, 2))), 0) AS lifetime_value,
        max(o_orderdate) AS last_order_at
    FROM customer FULL JOIN orders ON o_custkey = c_custkey
    WHERE custkey IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *, lifetime_value::DOUBLE / nullif(sum(lifetime_value) OVER (), 0) AS value_share FROM totals
