-- The outcome of each difference between two writable copies.
WITH decided AS (
    SELECT
        order_id,
        CASE
            WHEN r.order_id IS NULL THEN 'insert_into_replica'
            WHEN s.order_id IS NULL THEN 'insert_into_source'
            WHEN s.updated_at IS NULL AND r.updated_at IS NULL THEN 'unresolved'
            WHEN r.updated_at IS NULL OR s.updated_at >= r.updated_at + INTERVAL 30 MINUTE
                THEN 'update_replica'
            WHEN s.updated_at IS NULL OR r.updated_at >= s.updated_at + INTERVAL 30 MINUTE
                THEN 'update_source'
            ELSE 'unresolved'
        END AS outcome,
        CASE WHEN outcome LIKE '%replica' THEN s WHEN outcome LIKE '%source' THEN r END AS winner
    FROM shop_orders s FULL JOIN shop_orders_replica r USING (order_id)
    WHERE s IS DISTINCT FROM r
)
SELECT order_id, outcome, winner.total, winner.status, winner.updated_at FROM decided
