SELECT order_id, count(*) AS order_rows,
       (SELECT count(*) FROM raw_order_items c WHERE c.order_id = o.order_id) AS line_rows,
       (SELECT count(*) FROM raw_order_payments c WHERE c.order_id = o.order_id) AS payment_rows,
       (SELECT count(*) FROM raw_order_reviews c WHERE c.order_id = o.order_id) AS review_rows
FROM raw_orders o
WHERE starts_with(md5(order_id), '0')
GROUP BY order_id
