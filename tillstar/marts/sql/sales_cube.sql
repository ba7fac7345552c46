-- uses: purchased_lines, current_customers, current_products
SELECT grouping(purchase_year, customer_state, product_category_name)::INTEGER AS total_level,
       purchase_year, customer_state, product_category_name,
       count(DISTINCT order_id) AS order_count, count(DISTINCT customer_unique_id) AS buyer_count,
       count(*) AS line_count, coalesce(sum(price), 0) AS revenue
FROM (
    SELECT * REPLACE (upper(customer_state) AS customer_state), year(order_purchase_timestamp)::INTEGER AS purchase_year
    FROM purchased_lines LEFT JOIN current_customers USING (customer_id) LEFT JOIN current_products USING (product_id)
)
GROUP BY CUBE (purchase_year, customer_state, product_category_name)
HAVING count(*) > 0
