-- uses: current_lines, current_orders, seller_ratings
WITH sales AS (
    SELECT seller_id, count(*) AS line_count, count(DISTINCT order_id) AS order_count,
           coalesce(sum(price), 0) AS revenue,
           count(DISTINCT order_id) FILTER (lower(order_status) = 'canceled') AS canceled_orders,
           avg((order_delivered_carrier_date > shipping_limit_date)::INTEGER) AS late_handover_share
    FROM current_lines LEFT JOIN current_orders USING (order_id)
    WHERE seller_id IS NOT NULL
    GROUP BY seller_id
)
SELECT sales.*, count(review_id) AS review_count, avg(review_score) AS mean_score
FROM sales LEFT JOIN seller_ratings USING (seller_id)
GROUP BY ALL
