-- uses: current_products, current_lines, hand_translations
SELECT product_category_name, count(DISTINCT product_id) AS product_count, count(order_id) AS line_count,
       coalesce(sum(price), 0) AS revenue
FROM current_products p LEFT JOIN current_lines USING (product_id)
WHERE product_category_name NOT IN (SELECT product_category_name FROM hand_translations)
  AND NOT EXISTS (
      SELECT 1 FROM raw_product_category_name_translation t
      WHERE t.product_category_name = p.product_category_name AND product_category_name_english IS NOT NULL)
GROUP BY ALL
