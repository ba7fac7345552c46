-- uses: current_orders, line_totals, payment_totals, current_reviews
SELECT order_id, order_status, coalesce(line_count, 0) AS line_count, coalesce(seller_count, 0) AS seller_count,
       coalesce(price_total, 0) AS price_total, coalesce(freight_total, 0) AS freight_total,
       coalesce(payment_count, 0) AS payment_count, coalesce(paid_total, 0) AS paid_total, main_payment_type,
       coalesce(review_count, 0) AS review_count, mean_score
FROM current_orders
LEFT JOIN line_totals USING (order_id)
LEFT JOIN payment_totals USING (order_id)
LEFT JOIN (
    SELECT order_id, count(*) AS review_count, avg(review_score) FILTER (review_score BETWEEN 1 AND 5) AS mean_score
    FROM current_reviews GROUP BY order_id
) USING (order_id)
