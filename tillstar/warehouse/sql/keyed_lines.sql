SELECT md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [
           order_id, order_item_id::TEXT, product_id, seller_id, customer_id, shipping_limit_date::TEXT,
           price::TEXT, freight_value::TEXT
       ]], '-')) AS order_item_sk,
       order_id, order_item_id, product_id, seller_id, customer_id, shipping_limit_date, price, freight_value,
       export_date
FROM raw_order_items LEFT JOIN raw_orders USING (order_id, export_date)
