-- uses: basket_members, joint_purchases
WITH sold AS (SELECT product_id, count(*) AS orders FROM basket_members GROUP BY ALL)
SELECT product_a, product_b, pair_orders, a.orders AS orders_a, b.orders AS orders_b,
       pair_orders / a.orders AS confidence,
       pair_orders * (SELECT count(DISTINCT order_id) FROM basket_members) / (a.orders * b.orders) AS lift
FROM joint_purchases JOIN sold a ON a.product_id = product_a JOIN sold b ON b.product_id = product_b
WHERE product_a < product_b AND pair_orders >= 2
