SELECT * EXCLUDE (export_date), min(export_date) OVER (PARTITION BY order_id) AS first_export,
       export_date AS last_export
FROM raw_orders
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY export_date DESC) = 1
