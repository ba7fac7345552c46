WITH known AS (
    SELECT * FROM (SELECT DISTINCT export_date AS as_of FROM raw_orders) JOIN raw_orders ON export_date <= as_of
    QUALIFY row_number() OVER (PARTITION BY as_of, order_id ORDER BY export_date DESC) = 1
)
SELECT as_of, lower(order_status) AS order_status, count(*) AS order_count,
       count(*) FILTER (order_delivered_customer_date IS NULL AND order_estimated_delivery_date::DATE < as_of)
           AS overdue_count
FROM known
GROUP BY 1, 2
