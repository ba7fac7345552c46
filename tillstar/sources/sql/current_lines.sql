SELECT * FROM raw_order_items
QUALIFY row_number() OVER (PARTITION BY order_id, order_item_id ORDER BY export_date DESC) = 1
