SELECT * FROM raw_order_reviews
QUALIFY row_number() OVER (PARTITION BY review_id, order_id ORDER BY export_date DESC) = 1
