-- uses: keyed_payments
SELECT DISTINCT ON (order_payment_sk) * EXCLUDE (export_date) FROM keyed_payments
