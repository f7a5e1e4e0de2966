-- The parts with each brand's ten highest revenues.
SELECT p_partkey, p_brand, sum(l_extendedprice::VARCHAR::DECIMAL(28, 2)) AS revenue,
    (dense_rank() OVER (PARTITION BY p_brand ORDER BY revenue DESC))::INTEGER AS revenue_rank
FROM part JOIN lineitem ON l_partkey = p_partkey
WHERE p_brand IS NOT NULL AND isfinite(l_extendedprice)
GROUP BY p_partkey, p_brand
QUALIFY revenue_rank <= 10
