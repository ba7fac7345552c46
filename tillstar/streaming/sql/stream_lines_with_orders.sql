SELECT l.order_id, order_item_id, l.export_date, price, o.export_date AS order_export, customer_id
FROM raw_order_items l
LEFT JOIN raw_orders o ON l.order_id = o.order_id AND o.export_date BETWEEN l.export_date AND l.export_date + 180
QUALIFY row_number() OVER (PARTITION BY l.order_id, order_item_id, l.export_date ORDER BY o.export_date) = 1
