-- uses: current_lines
SELECT DISTINCT order_id, product_id FROM current_lines WHERE product_id IS NOT NULL
