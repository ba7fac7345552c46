SELECT *, if(repeated_rows > 0 OR greatest(null_product_rows, null_seller_rows, null_price_rows) > row_count / 2,
             'fail', 'pass') AS status
FROM (
    SELECT export_date, count(*) AS row_count, count(*) - count(DISTINCT (order_id, order_item_id)) AS repeated_rows,
           count(*) - count(product_id) AS null_product_rows, count(*) - count(seller_id) AS null_seller_rows,
           count(*) - count(price) AS null_price_rows
    FROM raw_order_items
    GROUP BY export_date
)
