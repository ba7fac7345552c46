-- uses: current_orders, current_customers
SELECT DISTINCT review_id, customer_unique_id
FROM raw_order_reviews JOIN current_orders USING (order_id) JOIN current_customers USING (customer_id)
WHERE customer_unique_id IS NOT NULL
