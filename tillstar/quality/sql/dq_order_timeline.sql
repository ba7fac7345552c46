-- uses: current_orders
SELECT order_id, broken_rule, (epoch_us(earlier) - epoch_us(later)) // 1000000 AS seconds_early
FROM (
    SELECT order_id, 'approved_before_purchase', order_purchase_timestamp, order_approved_at FROM current_orders
    UNION ALL
    SELECT order_id, 'carrier_before_approval', order_approved_at, order_delivered_carrier_date FROM current_orders
    UNION ALL
    SELECT order_id, 'delivered_before_carrier', order_delivered_carrier_date, order_delivered_customer_date
    FROM current_orders
) AS steps (order_id, broken_rule, earlier, later)
WHERE later < earlier
UNION ALL
SELECT order_id, 'delivered_without_date', NULL FROM current_orders
WHERE lower(order_status) = 'delivered' AND order_delivered_customer_date IS NULL
