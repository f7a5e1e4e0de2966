-- The median and 95th percentile line amount per part.
SELECT l_partkey, count(*) AS line_count,
    quantile_cont(l_extendedprice, 0.5) AS median_price,
    quantile_cont(l_extendedprice, 0.95) AS p95_price,
    list_sort(list(l_extendedprice))[19 * count(*) // 20 + 1] AS p95_by_index
FROM lineitem WHERE l_partkey IS NOT NULL AND isfinite(l_extendedprice)
GROUP BY l_partkey
