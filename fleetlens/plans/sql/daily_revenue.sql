-- Revenue per day and its running total.
SELECT o_orderdate::DATE AS order_date, count(*) AS order_count,
    coalesce(sum(try_cast(o_totalprice::VARCHAR AS DECIMAL(28, 2))), 0) AS revenue,
    sum(revenue) OVER (ORDER BY order_date) AS cumulative_revenue
FROM orders WHERE o_orderdate IS NOT NULL
GROUP BY order_date
