SELECT date_trunc('hour', order_purchase_timestamp) AS hour_start, upper(customer_state) AS customer_state,
       count(DISTINCT order_id) AS order_count
FROM raw_orders LEFT JOIN raw_customers USING (customer_id)
WHERE order_purchase_timestamp IS NOT NULL
GROUP BY 1, 2
