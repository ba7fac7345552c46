-- uses: current_reviews, current_orders
SELECT CAST(order_delivered_customer_date::DATE - order_estimated_delivery_date::DATE AS INTEGER) AS delay_days,
       count(*) AS review_count, count(DISTINCT order_id) AS order_count, avg(review_score) AS mean_score,
       count(*) FILTER (review_score <= 2) / count(*) AS low_share
FROM current_reviews JOIN current_orders USING (order_id)
WHERE review_score BETWEEN 1 AND 5
GROUP BY 1
