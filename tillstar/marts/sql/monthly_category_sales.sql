-- uses: purchased_lines, current_products
WITH months AS (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, product_category_name,
           count(DISTINCT order_id) AS order_count, count(*) AS line_count, coalesce(sum(price), 0) AS revenue
    FROM purchased_lines LEFT JOIN current_products USING (product_id)
    GROUP BY ALL
)
SELECT m.*, m.revenue::DOUBLE / nullif(sum(m.revenue) OVER (PARTITION BY m.purchase_month), 0) AS month_share,
       (m.revenue - b.revenue)::DOUBLE / nullif(b.revenue, 0) AS growth
FROM months m
LEFT JOIN months b ON b.purchase_month = m.purchase_month - INTERVAL 1 MONTH
                  AND b.product_category_name IS NOT DISTINCT FROM m.product_category_name
