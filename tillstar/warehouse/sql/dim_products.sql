-- uses: hand_translations
SELECT md5(array_to_string([coalesce(part, '_dbt_utils_surrogate_key_null_') FOR part IN [
           product_id, product_category_name_english, product_name_lenght::TEXT,
           product_description_lenght::TEXT, product_photos_qty::TEXT, product_weight_g::TEXT,
           product_length_cm::TEXT, product_height_cm::TEXT, product_width_cm::TEXT
       ]], '-')) AS product_sk,
       product_id, coalesce(hand_made_name, product_category_name_english) AS product_category_name,
       product_name_lenght AS product_name_length, product_description_lenght AS product_description_length,
       product_photos_qty, product_weight_g, product_length_cm, product_height_cm, product_width_cm
FROM (SELECT * FROM raw_products WHERE product_category_name IS NOT NULL)
LEFT JOIN raw_product_category_name_translation USING (product_category_name)
LEFT JOIN hand_translations USING (product_category_name)
