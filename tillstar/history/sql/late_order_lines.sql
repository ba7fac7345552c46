WITH lines AS (
    SELECT order_id, order_item_id, min(export_date) AS first_export, count(o.order_id) > 0 AS resent
    FROM raw_order_items l LEFT JOIN raw_orders o USING (order_id, export_date)
    GROUP BY order_id, order_item_id
)
SELECT l.order_id, order_item_id, first_export, o.export_date AS resolved_export,
       CAST(o.export_date - first_export AS INTEGER) AS wait_days, customer_id, resent
FROM lines l LEFT JOIN raw_orders o ON l.order_id = o.order_id AND o.export_date >= first_export
QUALIFY row_number() OVER (PARTITION BY l.order_id, order_item_id ORDER BY o.export_date) = 1
    AND o.export_date IS DISTINCT FROM first_export
