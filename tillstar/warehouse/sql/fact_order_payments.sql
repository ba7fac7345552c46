-- uses: keyed_payments
SELECT * EXCLUDE (export_date) FROM keyed_payments
QUALIFY export_date = min(export_date) OVER (PARTITION BY order_payment_sk)
