-- uses: current_lines
WITH usual AS (
    SELECT product_id, list(price ORDER BY price)[(count(*) + 1) // 2] AS median_price, count(*) AS product_lines
    FROM current_lines WHERE price IS NOT NULL GROUP BY product_id
)
SELECT order_id, order_item_id, product_id, price, median_price, product_lines
FROM current_lines JOIN usual USING (product_id)
WHERE product_lines >= 5 AND median_price > 0
  AND (price > 3 * median_price::DECIMAL(30, 2) OR 3 * price::DECIMAL(30, 2) < median_price)
