WITH sent AS (
    SELECT 'raw_orders' AS source_table, export_date, [order_id] AS row_key,
           [customer_id, order_status, order_purchase_timestamp::TEXT, order_approved_at::TEXT,
            order_delivered_carrier_date::TEXT, order_delivered_customer_date::TEXT,
            order_estimated_delivery_date::TEXT] AS cells
    FROM raw_orders
    UNION ALL
    SELECT 'raw_order_items', export_date, [order_id, order_item_id::TEXT],
           [product_id, seller_id, shipping_limit_date::TEXT, price::TEXT, freight_value::TEXT]
    FROM raw_order_items
    UNION ALL
    SELECT 'raw_order_payments', export_date, [order_id, payment_sequential::TEXT],
           [payment_type, payment_installments::TEXT, payment_value::TEXT]
    FROM raw_order_payments
    UNION ALL
    SELECT 'raw_order_reviews', export_date, [review_id, order_id],
           [review_score::TEXT, review_comment_title, review_comment_message, review_creation_date::TEXT,
            review_answer_timestamp::TEXT]
    FROM raw_order_reviews
), compared AS (
    SELECT *, lag(cells) OVER (PARTITION BY source_table, row_key ORDER BY export_date) AS earlier
    FROM (SELECT *, count(*) AS copies FROM sent GROUP BY ALL)
)
SELECT source_table, export_date, sum(copies)::BIGINT AS row_count,
       count(*) FILTER (earlier IS NULL) AS new_keys,
       count(earlier) FILTER (earlier IS DISTINCT FROM cells) AS changed_keys,
       count(*) FILTER (earlier IS NOT DISTINCT FROM cells) AS unchanged_keys,
       sum(copies)::BIGINT - count(*) AS repeated_rows
FROM compared
GROUP BY ALL
