-- uses: current_orders
WITH progress AS (
    SELECT order_purchase_timestamp AS purchased,
           if(order_approved_at >= purchased, order_approved_at, NULL) AS approved,
           if(order_delivered_carrier_date >= approved, order_delivered_carrier_date, NULL) AS shipped,
           if(order_delivered_customer_date >= shipped, order_delivered_customer_date, NULL) AS delivered
    FROM current_orders WHERE order_purchase_timestamp IS NOT NULL
), steps (purchased, stage, reached_at, came_from) AS (
    SELECT purchased, 'purchased', purchased, NULL FROM progress
    UNION ALL SELECT purchased, 'approved', approved, purchased FROM progress
    UNION ALL SELECT purchased, 'shipped', shipped, approved FROM progress
    UNION ALL SELECT purchased, 'delivered', delivered, shipped FROM progress
)
SELECT date_trunc('month', purchased)::DATE AS purchase_month, stage, count(reached_at) AS order_count,
       count(reached_at) / count(*) AS reached_share,
       avg(epoch_us(reached_at) - epoch_us(came_from)) / 3600e6 AS mean_hours
FROM steps
GROUP BY ALL
