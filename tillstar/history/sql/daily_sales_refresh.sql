-- uses: purchased_lines
SELECT order_purchase_timestamp::DATE AS purchase_date, seller_id, count(DISTINCT order_id) AS order_count,
       count(*) AS line_count, coalesce(sum(price), 0) AS revenue, coalesce(sum(freight_value), 0) AS freight
FROM purchased_lines
GROUP BY ALL
