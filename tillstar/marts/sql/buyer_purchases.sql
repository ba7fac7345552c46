-- uses: current_orders, current_customers
SELECT * FROM current_orders JOIN current_customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
