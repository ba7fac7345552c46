-- uses: current_lines, current_products
SELECT list_sort(list(DISTINCT product_category_name)) AS categories
FROM current_lines JOIN current_products USING (product_id)
WHERE product_category_name IS NOT NULL
GROUP BY order_id
