-- uses: buyer_purchases
SELECT from_state, to_state, count(*) AS move_count, count(DISTINCT customer_unique_id) AS buyer_count
FROM (
    SELECT customer_unique_id, upper(lag(customer_state) OVER history) AS from_state, upper(customer_state) AS to_state
    FROM buyer_purchases
    WINDOW history AS (PARTITION BY customer_unique_id ORDER BY order_purchase_timestamp, order_id)
    QUALIFY lag(customer_id) OVER history <> customer_id
)
GROUP BY ALL
