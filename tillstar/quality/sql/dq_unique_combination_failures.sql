-- uses: fact_order_items
SELECT * EXCLUDE (order_item_sk, customer_id), count(*) AS row_count,
       count(DISTINCT order_item_sk) AS distinct_keys, count(*) - count(customer_id) AS rows_without_customer
FROM fact_order_items
GROUP BY ALL
HAVING count(*) > 1
