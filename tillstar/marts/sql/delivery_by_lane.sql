-- uses: current_lines, current_orders, current_customers
WITH deliveries AS (
    SELECT DISTINCT order_id,
           (SELECT min(upper(seller_state)) FROM raw_sellers s WHERE s.seller_id = l.seller_id) AS seller_state,
           upper(customer_state) AS customer_state,
           CAST(order_delivered_customer_date::DATE - order_purchase_timestamp::DATE AS INTEGER) AS days,
           order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE AS late
    FROM current_lines l JOIN current_orders USING (order_id) LEFT JOIN current_customers USING (customer_id)
)
SELECT seller_state, customer_state, count(*) AS order_count, avg(days) AS mean_days,
       list(days ORDER BY days)[(count(*) + 1) // 2] AS median_days,
       list(days ORDER BY days)[(9 * count(*) + 9) // 10] AS p90_days,
       count(*) FILTER (late) AS late_count
FROM deliveries
WHERE days IS NOT NULL
GROUP BY seller_state, customer_state
