SELECT DISTINCT * FROM raw_products
