WITH links (child_table, column_name) AS (VALUES
    ('raw_orders', 'customer_id'), ('raw_order_items', 'order_id'), ('raw_order_payments', 'order_id'),
    ('raw_order_reviews', 'order_id'), ('raw_order_items', 'product_id'), ('raw_order_items', 'seller_id'),
    ('raw_products', 'product_category_name')
), children (child_table, column_name, id, known) AS (
    SELECT 'raw_orders', 'customer_id', customer_id, customer_id IN (SELECT customer_id FROM raw_customers)
    FROM raw_orders
    UNION ALL SELECT 'raw_order_items', 'order_id', order_id, order_id IN (SELECT order_id FROM raw_orders)
    FROM raw_order_items
    UNION ALL SELECT 'raw_order_payments', 'order_id', order_id, order_id IN (SELECT order_id FROM raw_orders)
    FROM raw_order_payments
    UNION ALL SELECT 'raw_order_reviews', 'order_id', order_id, order_id IN (SELECT order_id FROM raw_orders)
    FROM raw_order_reviews
    UNION ALL SELECT 'raw_order_items', 'product_id', product_id, product_id IN (SELECT product_id FROM raw_products)
    FROM raw_order_items
    UNION ALL SELECT 'raw_order_items', 'seller_id', seller_id, seller_id IN (SELECT seller_id FROM raw_sellers)
    FROM raw_order_items
    UNION ALL SELECT 'raw_products', 'product_category_name', product_category_name,
                     product_category_name IN (SELECT product_category_name FROM raw_product_category_name_translation)
    FROM raw_products
)
SELECT l.child_table, l.column_name, count(c.child_table) AS child_rows, count(c.child_table) - count(id) AS null_rows,
       count(id) FILTER (known IS NOT TRUE) AS orphan_rows,
       count(DISTINCT id) FILTER (known IS NOT TRUE) AS orphan_values
FROM links l LEFT JOIN children c ON l.child_table = c.child_table AND l.column_name = c.column_name
GROUP BY ALL
