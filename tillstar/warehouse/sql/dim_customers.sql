SELECT md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [
           customer_unique_id, customer_id
       ]], '-')) AS customer_sk,
       customer_unique_id AS customer_id, customer_id AS customer_address_id
FROM raw_customers
