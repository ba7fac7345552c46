SELECT * FROM raw_order_payments
QUALIFY row_number() OVER (PARTITION BY order_id, payment_sequential ORDER BY export_date DESC) = 1
