-- uses: declared_columns, dq_not_null_failures, dq_unique_failures
WITH tests AS (
    SELECT model, 'unique' AS test_name, unnest(unique_columns) AS column_name FROM declared_columns
    UNION ALL SELECT model, 'not_null', unnest(unique_columns || other_columns) FROM declared_columns
    UNION ALL SELECT model, 'unique_combination', '*' FROM declared_columns
), combinations AS (
    SELECT 'dim_customers' AS model, n
    FROM (SELECT * EXCLUDE (customer_sk), count(*) AS n FROM dim_customers GROUP BY ALL)
    UNION ALL SELECT 'dim_customer_address', n
    FROM (SELECT * EXCLUDE (customer_address_sk), count(*) AS n FROM dim_customer_address GROUP BY ALL)
    UNION ALL SELECT 'dim_seller', n
    FROM (SELECT * EXCLUDE (seller_sk), count(*) AS n FROM dim_seller GROUP BY ALL)
    UNION ALL SELECT 'dim_products', n
    FROM (SELECT * EXCLUDE (product_sk), count(*) AS n FROM dim_products GROUP BY ALL)
    UNION ALL SELECT 'dim_orders', n
    FROM (SELECT * EXCLUDE (order_sk), count(*) AS n FROM dim_orders GROUP BY ALL)
    UNION ALL SELECT 'fact_order_items', n
    FROM (SELECT * EXCLUDE (order_item_sk, customer_id), count(*) AS n FROM fact_order_items GROUP BY ALL)
    UNION ALL SELECT 'fact_order_payments', n
    FROM (SELECT * EXCLUDE (order_payment_sk), count(*) AS n FROM fact_order_payments GROUP BY ALL)
    UNION ALL SELECT 'fact_order_reviews', n
    FROM (SELECT * EXCLUDE (order_review_sk), count(*) AS n FROM fact_order_reviews GROUP BY ALL)
), found AS (
    SELECT model, 'unique' AS test_name, column_name, 1 AS failure FROM dq_unique_failures
    UNION ALL SELECT model, 'not_null', column_name, 1 FROM dq_not_null_failures
    UNION ALL SELECT model, 'unique_combination', '*', 1 FROM combinations WHERE n > 1
)
SELECT model, test_name, column_name, count(failure) AS failures, if(count(failure) = 0, 'pass', 'fail') AS status
FROM tests LEFT JOIN found USING (model, test_name, column_name)
GROUP BY model, test_name, column_name
