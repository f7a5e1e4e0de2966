-- The orders after filling emails and cancelling stale pending orders.
SELECT
    order_id,
    coalesce(o.email, donor.email) AS email,
    if(o.status = 'pending' AND created_at < TIMESTAMP '2025-01-01', 'cancelled', o.status)
        AS status,
    o.email IS NULL AND donor.email IS NOT NULL AS email_filled,
    o.status = 'pending' AND created_at < TIMESTAMP '2025-01-01' AS status_changed
FROM shop_orders o
LEFT JOIN (
    SELECT customer_id, email FROM shop_orders_replica WHERE email IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY created_at DESC, order_id DESC) = 1
) donor USING (customer_id)
