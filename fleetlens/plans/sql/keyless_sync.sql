-- One change per copy of a row that the replica lacks or has too often.
WITH counted AS (
    SELECT customer_id, total, status, note,
        count(*) FILTER (in_source) AS source_copies,
        count(*) FILTER (NOT in_source) AS replica_copies
    FROM (SELECT *, true AS in_source FROM shop_orders
          UNION ALL SELECT *, false FROM shop_orders_replica)
    GROUP BY ALL
)
SELECT if(source_copies > replica_copies, 'INSERT', 'DELETE') AS action, counted.*
FROM counted, unnest(range(abs(source_copies - replica_copies)))
