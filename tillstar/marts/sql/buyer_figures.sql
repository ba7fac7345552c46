-- uses: buyer_purchases, line_totals
SELECT customer_unique_id,
       CAST(max(max(order_purchase_timestamp)::DATE) OVER () - max(order_purchase_timestamp)::DATE AS INTEGER)
           AS recency_days,
       count(*) AS order_count, coalesce(sum(price_total), 0) AS spend
FROM buyer_purchases LEFT JOIN line_totals USING (order_id)
GROUP BY customer_unique_id
