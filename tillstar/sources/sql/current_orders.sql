SELECT * FROM raw_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY export_date DESC) = 1
