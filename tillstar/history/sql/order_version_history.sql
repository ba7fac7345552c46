-- uses: order_column_changes
WITH starts AS (
    SELECT order_id, min(export_date) AS export_date FROM raw_orders GROUP BY order_id
    UNION SELECT order_id, export_date FROM order_column_changes
)
SELECT * EXCLUDE (export_date), CAST(row_number() OVER versions AS INTEGER) AS version_no,
       export_date AS valid_from, lead(export_date) OVER versions AS valid_to, valid_to IS NULL AS is_current
FROM (SELECT DISTINCT * FROM raw_orders) JOIN starts USING (order_id, export_date)
WINDOW versions AS (PARTITION BY order_id ORDER BY export_date)
