-- uses: current_orders
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, lower(order_status) AS order_status,
       count(*) AS order_count
FROM current_orders
GROUP BY 1, 2
