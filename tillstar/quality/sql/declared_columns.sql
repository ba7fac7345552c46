-- The tested columns of each table. All must be filled; some must also be unique.
SELECT * FROM (VALUES
    ('dim_customers', ['customer_sk'], ['customer_id']),
    ('dim_customer_address', ['customer_address_sk', 'customer_address_id'], []),
    ('dim_seller', ['seller_sk', 'seller_id'], []),
    ('dim_products', ['product_sk', 'product_id'], ['product_category_name']),
    ('dim_orders', ['order_sk'], ['order_id']),
    ('fact_order_items', ['order_item_sk'], ['order_id']),
    ('fact_order_payments', ['order_payment_sk'], ['order_id']),
    ('fact_order_reviews', ['order_review_sk'], ['review_id'])
) AS declared (model, unique_columns, other_columns)
