SELECT md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [
           order_id, payment_sequential::TEXT, payment_type, payment_installments::TEXT, payment_value::TEXT
       ]], '-')) AS order_payment_sk, *
FROM raw_order_payments
