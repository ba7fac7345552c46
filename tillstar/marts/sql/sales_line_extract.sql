-- uses: current_lines, current_orders, current_customers, current_products, hand_translations
SELECT l.order_id, order_item_id, l.product_id, seller_id, price, freight_value, order_status,
       order_purchase_timestamp, o.customer_id AS customer_address_id, customer_unique_id AS customer_id,
       customer_state,
       (SELECT min(seller_state) FROM raw_sellers s WHERE s.seller_id = l.seller_id) AS seller_state,
       coalesce(hand_made_name, (SELECT min(product_category_name_english)
                                 FROM raw_product_category_name_translation t
                                 WHERE t.product_category_name = p.product_category_name)) AS category
FROM current_lines l
LEFT JOIN current_orders o USING (order_id)
LEFT JOIN current_customers USING (customer_id)
LEFT JOIN current_products p USING (product_id)
LEFT JOIN hand_translations USING (product_category_name)
