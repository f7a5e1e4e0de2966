-- Rows 41 to 80 of the open-order listing.
SELECT if(place <= 60, 'offset', 'keyset') AS method,
    ((place - 1) % 20 + 1)::INTEGER AS row_on_page,
    o_orderkey, o_orderdate, printf('ORD-%010d', o_orderkey) AS order_label,
    CASE WHEN o_totalprice >= 250000 THEN 'large' WHEN o_totalprice >= 50000 THEN 'medium'
         ELSE 'small' END AS size_band,
    floor(o_totalprice / 1000)::BIGINT AS price_thousands
FROM (SELECT *, row_number() OVER (ORDER BY o_orderdate, o_orderkey) AS place
      FROM orders
      WHERE o_orderstatus IN ('O', 'P') AND o_totalprice BETWEEN 1000 AND 400000
          AND year(o_orderdate) BETWEEN 1996 AND 2000 AND o_orderpriority NOT LIKE '5%')
WHERE place BETWEEN 41 AND 80
