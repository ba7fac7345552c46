-- uses: current_payments, current_orders
SELECT * EXCLUDE (mean_installments),
       paid_total::DOUBLE / nullif(sum(paid_total) OVER (PARTITION BY purchase_month), 0) AS month_share,
       mean_installments
FROM (
    SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month, lower(payment_type) AS payment_type,
           count(*) AS payment_count, count(DISTINCT order_id) AS order_count,
           coalesce(sum(payment_value), 0) AS paid_total,
           avg(payment_installments) FILTER (payment_installments >= 1) AS mean_installments
    FROM current_payments LEFT JOIN current_orders USING (order_id)
    GROUP BY 1, 2
)
