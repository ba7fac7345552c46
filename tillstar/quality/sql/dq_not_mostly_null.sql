WITH filled AS (
    SELECT 'raw_customers' AS source_table, count(*) AS row_count, count(COLUMNS(*)) FROM raw_customers
    UNION ALL BY NAME
    SELECT 'raw_sellers' AS source_table, count(*) AS row_count, count(COLUMNS(*)) FROM raw_sellers
    UNION ALL BY NAME
    SELECT 'raw_products' AS source_table, count(*) AS row_count, count(COLUMNS(*)) FROM raw_products
    UNION ALL BY NAME
    SELECT 'raw_product_category_name_translation' AS source_table, count(*) AS row_count, count(COLUMNS(*))
    FROM raw_product_category_name_translation
    UNION ALL BY NAME
    SELECT 'raw_orders' AS source_table, count(*) AS row_count, count(COLUMNS(*)) FROM raw_orders
    UNION ALL BY NAME
    SELECT 'raw_order_items' AS source_table, count(*) AS row_count, count(COLUMNS(*)) FROM raw_order_items
    UNION ALL BY NAME
    SELECT 'raw_order_payments' AS source_table, count(*) AS row_count, count(COLUMNS(*)) FROM raw_order_payments
    UNION ALL BY NAME
    SELECT 'raw_order_reviews' AS source_table, count(*) AS row_count, count(COLUMNS(*)) FROM raw_order_reviews
)
SELECT source_table, column_name, row_count, row_count - filled_rows AS null_count,
       null_count / nullif(row_count, 0) AS null_share, if(2 * null_count > row_count, 'fail', 'pass') AS status
FROM (UNPIVOT filled ON COLUMNS(* EXCLUDE (source_table, row_count)) INTO NAME column_name VALUE filled_rows)
