-- uses: dim_customers, dim_customer_address, dim_seller, dim_products, dim_orders, fact_order_items, fact_order_payments, fact_order_reviews
-- Every row of the star schema, with the values that its tests look at.
SELECT 'dim_customers' AS model, customer_sk AS surrogate_key, customer_address_id AS source_id,
       MAP {'customer_sk': customer_sk} AS unique_values,
       MAP {'customer_sk': customer_sk, 'customer_id': customer_id} AS required_values
FROM dim_customers
UNION ALL
SELECT 'dim_customer_address', customer_address_sk, customer_address_id,
       MAP {'customer_address_sk': customer_address_sk, 'customer_address_id': customer_address_id},
       MAP {'customer_address_sk': customer_address_sk, 'customer_address_id': customer_address_id}
FROM dim_customer_address
UNION ALL
SELECT 'dim_seller', seller_sk, seller_id,
       MAP {'seller_sk': seller_sk, 'seller_id': seller_id}, MAP {'seller_sk': seller_sk, 'seller_id': seller_id}
FROM dim_seller
UNION ALL
SELECT 'dim_products', product_sk, product_id, MAP {'product_sk': product_sk, 'product_id': product_id},
       MAP {'product_sk': product_sk, 'product_id': product_id, 'product_category_name': product_category_name}
FROM dim_products
UNION ALL
SELECT 'dim_orders', order_sk, order_id, MAP {'order_sk': order_sk}, MAP {'order_sk': order_sk, 'order_id': order_id}
FROM dim_orders
UNION ALL
SELECT 'fact_order_items', order_item_sk, order_id,
       MAP {'order_item_sk': order_item_sk}, MAP {'order_item_sk': order_item_sk, 'order_id': order_id}
FROM fact_order_items
UNION ALL
SELECT 'fact_order_payments', order_payment_sk, order_id,
       MAP {'order_payment_sk': order_payment_sk}, MAP {'order_payment_sk': order_payment_sk, 'order_id': order_id}
FROM fact_order_payments
UNION ALL
SELECT 'fact_order_reviews', order_review_sk, order_id,
       MAP {'order_review_sk': order_review_sk}, MAP {'order_review_sk': order_review_sk, 'review_id': review_id}
FROM fact_order_reviews
