-- uses: current_lines
SELECT order_id, count(*) AS line_count, count(DISTINCT seller_id) AS seller_count,
       coalesce(sum(price), 0) AS price_total, coalesce(sum(freight_value), 0) AS freight_total
FROM current_lines
GROUP BY order_id
