SELECT md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [
           seller_id, seller_zip_code_prefix, seller_city, seller_state
       ]], '-')) AS seller_sk, *
FROM raw_sellers
