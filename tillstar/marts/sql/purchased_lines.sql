-- uses: current_lines, current_orders
SELECT l.*, o.customer_id, o.order_purchase_timestamp
FROM current_lines l JOIN current_orders o USING (order_id)
WHERE order_purchase_timestamp IS NOT NULL
