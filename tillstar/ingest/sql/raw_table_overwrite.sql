SELECT * EXCLUDE (export_date)
FROM raw_order_reviews
WHERE export_date = (SELECT max(export_date) FROM raw_order_reviews)
