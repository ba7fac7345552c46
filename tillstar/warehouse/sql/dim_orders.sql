-- uses: keyed_orders
SELECT * EXCLUDE (export_date) FROM keyed_orders
QUALIFY export_date = min(export_date) OVER (PARTITION BY order_sk)
