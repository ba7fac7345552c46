SELECT md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [
           customer_address_id, customer_zip_code_prefix, customer_city, customer_state
       ]], '-')) AS customer_address_sk, *
FROM (SELECT customer_id AS customer_address_id, * EXCLUDE (customer_id, customer_unique_id) FROM raw_customers)
