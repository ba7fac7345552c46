WITH purchases AS (
    SELECT DISTINCT customer_id, order_id, order_purchase_timestamp AS bought FROM raw_orders
    WHERE customer_id IS NOT NULL AND order_purchase_timestamp IS NOT NULL
), gaps AS (
    SELECT *, bought - lag(bought) OVER (PARTITION BY customer_id ORDER BY bought) AS gap FROM purchases
), numbered AS (
    SELECT *, count(*) FILTER (gap > INTERVAL 30 MINUTE) OVER (PARTITION BY customer_id ORDER BY bought) AS session_no
    FROM gaps
)
SELECT customer_id, min(bought) AS session_start, max(bought) AS last_purchase, count(*) AS purchase_count
FROM numbered
GROUP BY customer_id, session_no
