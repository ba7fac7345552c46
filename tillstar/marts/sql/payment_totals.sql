-- uses: current_payments
SELECT order_id, count(*) AS payment_count, coalesce(sum(payment_value), 0) AS paid_total,
       first(payment_type ORDER BY payment_value DESC NULLS LAST, payment_sequential) AS main_payment_type
FROM current_payments
GROUP BY order_id
