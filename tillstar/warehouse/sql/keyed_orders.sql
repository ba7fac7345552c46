SELECT md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [
           order_id, customer_id, order_status, order_purchase_timestamp::TEXT, order_approved_at::TEXT,
           order_delivered_carrier_date::TEXT, order_delivered_customer_date::TEXT,
           order_estimated_delivery_date::TEXT
       ]], '-')) AS order_sk, *
FROM raw_orders
