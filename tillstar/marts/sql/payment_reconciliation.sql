-- uses: current_orders, line_totals, payment_totals
SELECT date_trunc('month', order_purchase_timestamp)::DATE AS purchase_month,
       CASE WHEN line_count IS NULL AND payment_count IS NULL THEN 'empty'
            WHEN line_count IS NULL THEN 'no_lines'
            WHEN payment_count IS NULL THEN 'no_payments'
            WHEN paid_total = price_total + freight_total THEN 'balanced'
            WHEN paid_total > price_total + freight_total THEN 'overpaid'
            ELSE 'underpaid' END AS outcome,
       count(*) AS order_count, coalesce(sum(price_total + freight_total), 0) AS billed_total,
       coalesce(sum(paid_total), 0) AS paid_total
FROM current_orders FULL JOIN line_totals USING (order_id) FULL JOIN payment_totals USING (order_id)
GROUP BY 1, 2
