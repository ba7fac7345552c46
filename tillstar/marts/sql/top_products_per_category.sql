-- uses: current_lines, current_products
SELECT product_category_name,
       CAST(row_number() OVER (PARTITION BY product_category_name ORDER BY revenue DESC, product_id) AS INTEGER)
           AS revenue_rank,
       product_id, revenue, line_count, seller_count
FROM (
    SELECT product_category_name, product_id, coalesce(sum(price), 0) AS revenue, count(*) AS line_count,
           count(DISTINCT seller_id) AS seller_count
    FROM current_lines JOIN current_products USING (product_id)
    WHERE product_category_name IS NOT NULL
    GROUP BY ALL
)
QUALIFY revenue_rank <= 10
