-- uses: fact_order_items, current_orders
WITH filled AS (
    SELECT f.* REPLACE (coalesce(f.customer_id, o.customer_id) AS customer_id),
           f.customer_id IS NULL AND o.customer_id IS NOT NULL AS repaired
    FROM fact_order_items f LEFT JOIN current_orders o ON f.order_id = o.order_id
), rekeyed AS (
SELECT md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [
           order_id, order_item_id::TEXT, product_id, seller_id, customer_id, shipping_limit_date::TEXT,
           price::TEXT, freight_value::TEXT
       ]], '-')) AS order_item_sk, * EXCLUDE (order_item_sk)
FROM filled
)
SELECT * EXCLUDE (repaired) FROM rekeyed
WHERE NOT repaired OR order_item_sk NOT IN (SELECT order_item_sk FROM fact_order_items)
